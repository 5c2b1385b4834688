-- Second scheduled run of the price fact: target over the first run's rows plus rows past
-- its one global mark, metrics computed over a 30-day lookback context only.
WITH first_rows AS (SELECT * FROM stock_prices WHERE extract_date <= DATE '2026-10-30'),
stg1 AS (
  SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM first_rows)
  WHERE rn = 1
),
target_w AS (
  SELECT *, lag(close_price) OVER win AS prev_close,
    sum(c) OVER (win ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
    count(c) OVER (win ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
    sum(c) OVER (win ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(c) OVER (win ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20
  FROM (SELECT *, CAST(close_price * 10000 AS HUGEINT) AS c, CAST(open_price * 10000 AS HUGEINT) AS o
        FROM stg1)
  WINDOW win AS (PARTITION BY symbol ORDER BY trade_date)
), target AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
    CAST(close_price - open_price AS DECIMAL(13,4)) AS daily_change,
    CAST(CAST(sign((c - o) * 1000000) * sign(o) * ((2 * abs((c - o) * 1000000) + abs(o))
         // nullif(2 * abs(o), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(22,4)) AS daily_return_pct,
    CAST(close_price - prev_close AS DECIMAL(13,4)) AS price_change_from_prev,
    CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // nullif(2 * n5, 0)) AS DECIMAL(30,0)) * 0.0001
         AS DECIMAL(12,4)) AS moving_avg_5d,
    CAST(CAST(sign(s20) * ((2 * abs(s20) + n20) // nullif(2 * n20, 0)) AS DECIMAL(30,0)) * 0.0001
         AS DECIMAL(12,4)) AS moving_avg_20d
  FROM target_w
),
stg2 AS (
  SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM stock_prices)
  WHERE rn = 1
),
mark AS (SELECT max(trade_date) AS m FROM target),
ctx AS (SELECT * FROM stg2 WHERE trade_date >= (SELECT m FROM mark) - INTERVAL 30 DAY),
calc_w AS (
  SELECT *, lag(close_price) OVER win AS prev_close,
    sum(c) OVER (win ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
    count(c) OVER (win ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
    sum(c) OVER (win ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(c) OVER (win ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20
  FROM (SELECT *, CAST(close_price * 10000 AS HUGEINT) AS c, CAST(open_price * 10000 AS HUGEINT) AS o
        FROM ctx)
  WINDOW win AS (PARTITION BY symbol ORDER BY trade_date)
), calc AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
    CAST(close_price - open_price AS DECIMAL(13,4)) AS daily_change,
    CAST(CAST(sign((c - o) * 1000000) * sign(o) * ((2 * abs((c - o) * 1000000) + abs(o))
         // nullif(2 * abs(o), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(22,4)) AS daily_return_pct,
    CAST(close_price - prev_close AS DECIMAL(13,4)) AS price_change_from_prev,
    CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // nullif(2 * n5, 0)) AS DECIMAL(30,0)) * 0.0001
         AS DECIMAL(12,4)) AS moving_avg_5d,
    CAST(CAST(sign(s20) * ((2 * abs(s20) + n20) // nullif(2 * n20, 0)) AS DECIMAL(30,0)) * 0.0001
         AS DECIMAL(12,4)) AS moving_avg_20d
  FROM calc_w
),
result AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, daily_change, daily_return_pct, price_change_from_prev, moving_avg_5d, moving_avg_20d FROM target
  UNION ALL
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, daily_change, daily_return_pct, price_change_from_prev, moving_avg_5d, moving_avg_20d FROM calc WHERE trade_date > (SELECT m FROM mark)
)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, daily_change, daily_return_pct, price_change_from_prev, moving_avg_5d, moving_avg_20d FROM result
