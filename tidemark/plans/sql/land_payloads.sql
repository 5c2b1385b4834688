-- Landed .json payloads of both feeds with a valid date segment, body unchanged.
WITH o AS (
  SELECT 'stocks' AS feed, file_path, body FROM price_landing
  UNION ALL
  SELECT 'econ', file_path, body FROM indicator_landing
), p AS (
  SELECT feed,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS entity, coalesce(body, '') AS body
  FROM o WHERE file_path LIKE '%.json'
)
SELECT * FROM p WHERE extract_date IS NOT NULL
