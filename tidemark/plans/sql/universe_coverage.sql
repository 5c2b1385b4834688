-- Configured entities never loaded, and loaded entities never configured.
WITH loaded AS (
  SELECT 'stocks' AS feed, symbol AS entity_id, count(*) AS raw_rows FROM stock_prices GROUP BY symbol
  UNION ALL
  SELECT 'econ', series_id, count(*) FROM econ_indicators GROUP BY series_id
), configured AS (
  SELECT DISTINCT feed, entity_id FROM tracked_universe
)
SELECT coalesce(l.feed, c.feed) AS feed, coalesce(l.entity_id, c.entity_id) AS entity_id,
       CASE WHEN l.entity_id IS NULL THEN 'configured_only' ELSE 'loaded_only' END AS side,
       coalesce(l.raw_rows, 0) AS raw_rows
FROM loaded l FULL OUTER JOIN configured c ON l.feed = c.feed AND l.entity_id = c.entity_id
WHERE l.entity_id IS NULL OR c.entity_id IS NULL
