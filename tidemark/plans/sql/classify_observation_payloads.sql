-- Status and reported error message of each landed indicator payload.
WITH o AS (
  SELECT regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS series_id,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM indicator_landing WHERE file_path LIKE '%.json'
), s AS (
  SELECT series_id, extract_date, j,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN list_contains(json_keys(j), 'error_code') THEN 'api_error'
              WHEN coalesce(json_type(j, '$.observations'), '') <> 'ARRAY'
                   OR json_array_length(j, '$.observations') = 0 THEN 'empty'
              ELSE 'ok' END AS status
  FROM o
)
SELECT series_id, extract_date, status,
       CASE WHEN status = 'api_error' THEN json_extract_string(j, '$.error_message') END AS error
FROM s
