-- The 100 newest staged bars of each symbol, ranked from the newest.
WITH stg AS (
  SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM stock_prices)
  WHERE rn = 1
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS rank
  FROM stg) WHERE rank <= 100
