-- Status and error text of each landed price payload.
WITH o AS (
  SELECT regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS symbol,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM price_landing WHERE file_path LIKE '%.json'
), s AS (
  SELECT symbol, extract_date, j,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN list_contains(json_keys(j), 'Error Message') THEN 'api_error'
              WHEN list_contains(json_keys(j), 'Note') THEN 'rate_limited'
              WHEN coalesce(json_type(j, '$."Time Series (Daily)"'), '') <> 'OBJECT'
                   OR len(json_keys(j, '$."Time Series (Daily)"')) = 0 THEN 'empty'
              ELSE 'ok' END AS status
  FROM o
)
SELECT symbol, extract_date, status,
       CASE WHEN status = 'api_error' THEN json_extract_string(j, '$."Error Message"')
            WHEN status = 'rate_limited' THEN json_extract_string(j, '$."Note"') END AS error
FROM s
