-- Price payloads whose metadata symbol differs from the file name's symbol.
WITH o AS (
  SELECT regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS symbol,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM price_landing WHERE file_path LIKE '%.json'
), m AS (
  SELECT symbol, extract_date, json_extract_string(j, '$."Meta Data"."2. Symbol"') AS meta_symbol
  FROM o WHERE j IS NOT NULL
)
SELECT symbol, extract_date, meta_symbol, lower(meta_symbol) = lower(symbol) AS case_only
FROM m WHERE meta_symbol IS NOT NULL AND meta_symbol <> symbol
