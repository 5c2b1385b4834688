-- Observations of ok indicator payloads without the '.' marker, typed as decimals.
WITH o AS (
  SELECT regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS series_id,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM indicator_landing WHERE file_path LIKE '%.json'
), ok AS (
  SELECT series_id, extract_date, j FROM o
  WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'error_code')
    AND json_type(j, '$.observations') = 'ARRAY' AND json_array_length(j, '$.observations') > 0
), e AS (
  SELECT series_id, extract_date, unnest(json_extract(j, '$.observations[*]')) AS ob FROM ok
), t AS (
  SELECT series_id, extract_date,
         TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(ob, '$.date')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN trim(json_extract_string(ob, '$.date')) END AS DATE) AS date,
         json_extract_string(ob, '$.value') AS value_text
  FROM e
)
SELECT series_id, extract_date, date, TRY_CAST(trim(value_text) AS DECIMAL(18,4)) AS value
FROM t
WHERE value_text IS DISTINCT FROM '.' AND TRY_CAST(trim(value_text) AS DECIMAL(18,4)) IS NOT NULL
