-- Raw indicator rows from every valid ok payload under raw/econ/, '.' observations dropped.
WITH o AS (
  SELECT file_path, regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS series_id,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM indicator_landing WHERE file_path LIKE '%.json' AND file_path LIKE 'raw/econ/%'
), ok AS (
  SELECT file_path, series_id, extract_date, j FROM o
  WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'error_code')
    AND json_type(j, '$.observations') = 'ARRAY' AND json_array_length(j, '$.observations') > 0
), t AS (
  SELECT file_path, series_id, extract_date,
         TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(ob, '$.date')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN trim(json_extract_string(ob, '$.date')) END AS DATE) AS date,
         json_extract_string(ob, '$.value') AS value_text
  FROM (SELECT *, unnest(json_extract(j, '$.observations[*]')) AS ob FROM ok)
), bad AS (
  SELECT DISTINCT file_path FROM t
  WHERE date IS NULL OR value_text IS NULL
     OR (value_text <> '.' AND TRY_CAST(trim(value_text) AS DECIMAL(18,4)) IS NULL)
)
SELECT series_id, date, TRY_CAST(trim(value_text) AS DECIMAL(18,4)) AS value,
       TIMESTAMP '2027-01-04 18:30:00' AS loaded_at, extract_date
FROM t WHERE file_path NOT IN (SELECT file_path FROM bad) AND value_text <> '.'
