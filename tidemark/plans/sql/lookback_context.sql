-- Staged price rows dated within 30 days before the first run's mark, or later.
WITH stg AS (
  SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM stock_prices)
  WHERE rn = 1
)
SELECT * FROM stg WHERE trade_date >= (
  SELECT max(date) FROM stock_prices WHERE extract_date <= DATE '2026-10-30') - INTERVAL 30 DAY
