-- The warehouse's 18 checks: not_null, unique and accepted_values failures per model and column.
WITH lines AS (
  SELECT run_at, symbol, company_name, sector, industry, market_cap_tier FROM company_seed_runs
  UNION ALL
  SELECT TIMESTAMP '2027-01-04 18:00:00', symbol, company_name, sector, industry, market_cap_tier
  FROM companies
), states AS (
  SELECT run_at, symbol, min(company_name) AS company_name, min(sector) AS sector,
         min(industry) AS industry, min(market_cap_tier) AS market_cap_tier
  FROM lines GROUP BY run_at, symbol
  HAVING count(DISTINCT (company_name, sector, industry, market_cap_tier)) = 1
), marked AS (
  SELECT *, lag((company_name, sector, industry, market_cap_tier))
            OVER (PARTITION BY symbol ORDER BY run_at) AS prev
  FROM states
), versions AS (
  SELECT symbol, company_name, sector, industry, market_cap_tier, run_at AS valid_from
  FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM (company_name, sector, industry, market_cap_tier)
), history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to FROM versions
), dim AS (
  SELECT md5(symbol || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS company_key,
         symbol, company_name, sector, industry, market_cap_tier, valid_from, valid_to,
         valid_to IS NULL AS is_current
  FROM history
),
stg AS (
  SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST,
               open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
    FROM stock_prices)
  WHERE rn = 1
), scaled AS (
  SELECT *, CAST(close_price * 10000 AS HUGEINT) AS c, CAST(open_price * 10000 AS HUGEINT) AS o
  FROM stg
), w AS (
  SELECT *,
    lag(close_price) OVER win AS prev_close,
    sum(c) OVER (win ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
    count(c) OVER (win ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
    sum(c) OVER (win ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(c) OVER (win ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20
  FROM scaled
  WINDOW win AS (PARTITION BY symbol ORDER BY trade_date)
),
fct AS (
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
  CAST(close_price - open_price AS DECIMAL(13,4)) AS daily_change,
  CAST(CAST(sign((c - o) * 1000000) * sign(o) * ((2 * abs((c - o) * 1000000) + abs(o))
       // nullif(2 * abs(o), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(22,4)) AS daily_return_pct,
  CAST(close_price - prev_close AS DECIMAL(13,4)) AS price_change_from_prev,
  CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // nullif(2 * n5, 0)) AS DECIMAL(30,0)) * 0.0001
       AS DECIMAL(12,4)) AS moving_avg_5d,
  CAST(CAST(sign(s20) * ((2 * abs(s20) + n20) // nullif(2 * n20, 0)) AS DECIMAL(30,0)) * 0.0001
       AS DECIMAL(12,4)) AS moving_avg_20d
FROM w

),
rstg AS (
  SELECT series_id, date AS observation_date, value AS observation_value
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM econ_indicators)
  WHERE rn = 1
), rw AS (
  SELECT *, lag(observation_value) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev_value
  FROM rstg
), rscaled AS (
  SELECT *, CAST(observation_value * 10000 AS HUGEINT) AS v, CAST(prev_value * 10000 AS HUGEINT) AS p
  FROM rw
),
rfct AS (
SELECT series_id, observation_date, observation_value, prev_value,
  CAST(observation_value - prev_value AS DECIMAL(19,4)) AS change_from_prev,
  CAST(CAST(sign((v - p) * 1000000) * sign(p) * ((2 * abs((v - p) * 1000000) + abs(p))
       // nullif(2 * abs(p), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(28,4)) AS pct_change_from_prev
FROM rscaled

),
cal AS (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS date_day FROM range(3650) t(i))
SELECT 'stg_stock_prices' AS model, 'symbol' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE symbol IS NULL) AS failures FROM stg
UNION ALL SELECT 'stg_stock_prices', 'trade_date', 'not_null', count(*) FILTER (WHERE trade_date IS NULL) FROM stg
UNION ALL SELECT 'stg_stock_prices', 'close_price', 'not_null', count(*) FILTER (WHERE close_price IS NULL) FROM stg
UNION ALL SELECT 'stg_econ_indicators', 'series_id', 'not_null', count(*) FILTER (WHERE series_id IS NULL) FROM rstg
UNION ALL SELECT 'stg_econ_indicators', 'observation_date', 'not_null', count(*) FILTER (WHERE observation_date IS NULL) FROM rstg
UNION ALL SELECT 'stg_econ_indicators', 'observation_value', 'not_null', count(*) FILTER (WHERE observation_value IS NULL) FROM rstg
UNION ALL SELECT 'fct_daily_prices', 'symbol', 'not_null', count(*) FILTER (WHERE symbol IS NULL) FROM fct
UNION ALL SELECT 'fct_daily_prices', 'trade_date', 'not_null', count(*) FILTER (WHERE trade_date IS NULL) FROM fct
UNION ALL SELECT 'fct_daily_prices', 'daily_return_pct', 'not_null', count(*) FILTER (WHERE daily_return_pct IS NULL) FROM fct
UNION ALL SELECT 'fct_daily_prices', 'symbol', 'accepted_values', count(*) FROM fct
  WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT entity_id FROM tracked_universe WHERE feed = 'stocks')
UNION ALL SELECT 'fct_econ_readings', 'series_id', 'not_null', count(*) FILTER (WHERE series_id IS NULL) FROM rfct
UNION ALL SELECT 'fct_econ_readings', 'observation_date', 'not_null', count(*) FILTER (WHERE observation_date IS NULL) FROM rfct
UNION ALL SELECT 'fct_econ_readings', 'series_id', 'accepted_values', count(*) FROM rfct
  WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT entity_id FROM tracked_universe WHERE feed = 'econ')
UNION ALL SELECT 'dim_company', 'company_key', 'not_null', count(*) FILTER (WHERE company_key IS NULL) FROM dim
UNION ALL SELECT 'dim_company', 'symbol', 'not_null', count(*) FILTER (WHERE symbol IS NULL) FROM dim
UNION ALL SELECT 'dim_company', 'company_key', 'unique', count(*) FROM
  (SELECT company_key FROM dim WHERE company_key IS NOT NULL GROUP BY company_key HAVING count(*) > 1)
UNION ALL SELECT 'dim_time', 'date_day', 'not_null', count(*) FILTER (WHERE date_day IS NULL) FROM cal
UNION ALL SELECT 'dim_time', 'date_day', 'unique', count(*) FROM
  (SELECT date_day FROM cal GROUP BY date_day HAVING count(*) > 1)
