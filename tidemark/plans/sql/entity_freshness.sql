-- Latest extract, load and dated row per entity of each feed.
SELECT 'stocks' AS feed, symbol AS entity, max(extract_date) AS last_extract,
       max(loaded_at) AS last_loaded_at, max(date) AS last_date,
       count(DISTINCT extract_date) AS extracts
FROM stock_prices GROUP BY symbol
UNION ALL
SELECT 'econ', series_id, max(extract_date), max(loaded_at), max(date), count(DISTINCT extract_date)
FROM econ_indicators GROUP BY series_id
