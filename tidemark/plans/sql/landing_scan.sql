-- Counted landed objects of both feeds (.json paths, exact case) with ids from the path.
WITH o AS (
  SELECT 'stocks' AS feed, file_path, body, landed_at FROM price_landing
  UNION ALL
  SELECT 'econ', file_path, body, landed_at FROM indicator_landing
)
SELECT feed,
       TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
       regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS entity,
       coalesce(body, '') AS body, landed_at
FROM o WHERE file_path LIKE '%.json'
