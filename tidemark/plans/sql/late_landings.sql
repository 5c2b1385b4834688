-- Landed .json objects written on a later day than the extract date in their path.
WITH o AS (
  SELECT 'stocks' AS feed, file_path, landed_at FROM price_landing
  UNION ALL
  SELECT 'econ', file_path, landed_at FROM indicator_landing
), p AS (
  SELECT feed, landed_at,
         regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS entity,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date
  FROM o WHERE file_path LIKE '%.json'
)
SELECT feed, entity, extract_date, landed_at,
       CAST(CAST(landed_at AS DATE) - extract_date AS INTEGER) AS days_late
FROM p WHERE CAST(landed_at AS DATE) > extract_date
