-- Staged prices of the symbols configured for the price feed (exact match, each row once).
SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST,
             open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM stock_prices)
WHERE rn = 1 AND symbol IN (SELECT entity_id FROM tracked_universe WHERE feed = 'stocks')
