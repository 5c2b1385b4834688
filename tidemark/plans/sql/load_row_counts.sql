-- Raw rows and distinct entities per feed and extract date, before deduplication.
SELECT 'stocks' AS feed, extract_date, count(*) AS rows, count(DISTINCT symbol) AS entities
FROM stock_prices GROUP BY extract_date
UNION ALL
SELECT 'econ', extract_date, count(*), count(DISTINCT series_id)
FROM econ_indicators GROUP BY extract_date
