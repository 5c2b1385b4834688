-- Each price fact row with the company version in force at the end of its trade date.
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
), stg AS (
  SELECT symbol, date AS trade_date, open_price, close_price, volume
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST,
               open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
    FROM stock_prices)
  WHERE rn = 1
), fact AS (
  SELECT symbol, trade_date, close_price, volume,
    CAST(CAST(sign((c - o) * 1000000) * sign(o) * ((2 * abs((c - o) * 1000000) + abs(o))
         // nullif(2 * abs(o), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(22,4)) AS daily_return_pct
  FROM (SELECT *, CAST(close_price * 10000 AS HUGEINT) AS c, CAST(open_price * 10000 AS HUGEINT) AS o
        FROM stg)
)
SELECT f.symbol, f.trade_date, f.close_price, f.daily_return_pct, d.company_key, d.sector, d.industry,
       d.market_cap_tier
FROM fact f LEFT JOIN dim d
  ON d.symbol = f.symbol
 AND d.valid_from < CAST(f.trade_date + INTERVAL 1 DAY AS TIMESTAMP)
 AND (d.valid_to IS NULL OR d.valid_to >= CAST(f.trade_date + INTERVAL 1 DAY AS TIMESTAMP))
