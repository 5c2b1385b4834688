-- Daily price fact with exact half-away-from-zero rounding done in integers
-- (prices scaled by 10,000): round(n / d) = sign(n) sign(d) ((2|n| + |d|) div 2|d|).
WITH stg AS (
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
)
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
