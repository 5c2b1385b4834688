-- Entities per feed, extract date and status; configured entities without an object are missing.
WITH o AS (
  SELECT 'stocks' AS feed, file_path, body FROM price_landing
  UNION ALL
  SELECT 'econ', file_path, body FROM indicator_landing
), p AS (
  SELECT feed,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS entity,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM o WHERE file_path LIKE '%.json'
), statuses AS (
  SELECT feed, extract_date, entity,
    CASE WHEN j IS NULL THEN 'malformed'
         WHEN feed = 'stocks' AND list_contains(json_keys(j), 'Error Message') THEN 'api_error'
         WHEN feed = 'stocks' AND list_contains(json_keys(j), 'Note') THEN 'rate_limited'
         WHEN feed = 'stocks' AND (coalesce(json_type(j, '$."Time Series (Daily)"'), '') <> 'OBJECT'
              OR len(json_keys(j, '$."Time Series (Daily)"')) = 0) THEN 'empty'
         WHEN feed = 'econ' AND list_contains(json_keys(j), 'error_code') THEN 'api_error'
         WHEN feed = 'econ' AND (coalesce(json_type(j, '$.observations'), '') <> 'ARRAY'
              OR json_array_length(j, '$.observations') = 0) THEN 'empty'
         ELSE 'ok' END AS status
  FROM p
), dates AS (SELECT DISTINCT feed, extract_date FROM statuses
), configured AS (SELECT DISTINCT feed, entity_id AS entity FROM tracked_universe
), missing AS (
  SELECT d.feed, d.extract_date, c.entity, 'missing' AS status
  FROM dates d JOIN configured c ON c.feed = d.feed
  WHERE NOT EXISTS (SELECT 1 FROM statuses s WHERE s.feed = d.feed
                    AND s.extract_date IS NOT DISTINCT FROM d.extract_date AND s.entity = c.entity)
), everything AS (SELECT * FROM statuses UNION ALL SELECT * FROM missing)
SELECT feed, extract_date, status, count(*) AS n, list_sort(list(entity)) AS entities
FROM everything GROUP BY feed, extract_date, status
