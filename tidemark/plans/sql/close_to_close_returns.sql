-- Close-to-close return of each staged bar, rounded half away from zero in integers.
WITH stg AS (
  SELECT symbol, date AS trade_date, close_price
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST,
               open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
    FROM stock_prices)
  WHERE rn = 1
), w AS (
  SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM stg
), s AS (
  SELECT *, CAST(close_price * 10000 AS HUGEINT) AS c, CAST(prev_close * 10000 AS HUGEINT) AS p FROM w
)
SELECT symbol, trade_date, close_price, prev_close,
  CAST(CAST(sign((c - p) * 1000000) * sign(p) * ((2 * abs((c - p) * 1000000) + abs(p))
       // nullif(2 * abs(p), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(22,4)) AS return_pct
FROM s
