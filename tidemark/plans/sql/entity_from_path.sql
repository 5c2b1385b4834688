-- Feed, extract date, JSON flag and entity of every landed object, from its path alone.
WITH o AS (
  SELECT 'stocks' AS feed, file_path FROM price_landing
  UNION ALL
  SELECT 'econ', file_path FROM indicator_landing
)
SELECT file_path, feed,
       TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
       file_path LIKE '%.json' AS is_json,
       CASE WHEN file_path LIKE '%.json'
            THEN regexp_replace(split_part(file_path, '/', -1), '\.json$', '') END AS entity
FROM o
