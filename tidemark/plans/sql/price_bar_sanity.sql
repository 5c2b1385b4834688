-- Staged bars with inconsistent or missing prices or volume, and their problem codes.
WITH stg AS (
  SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM stock_prices)
  WHERE rn = 1
),
c AS (
  SELECT symbol, trade_date, list_sort(list_filter([
    CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
         THEN 'null_price' END,
    CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
         THEN 'non_positive_price' END,
    CASE WHEN high_price < low_price THEN 'high_below_low' END,
    CASE WHEN open_price < low_price OR open_price > high_price THEN 'open_outside_range' END,
    CASE WHEN close_price < low_price OR close_price > high_price THEN 'close_outside_range' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL)) AS problems
  FROM stg
)
SELECT * FROM c WHERE len(problems) > 0
