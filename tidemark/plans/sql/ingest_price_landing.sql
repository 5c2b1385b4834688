-- Raw price rows from every ok payload under raw/stocks/ whose entries all type; loaded_at is the run time.
WITH o AS (
  SELECT file_path, regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS symbol,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM price_landing WHERE file_path LIKE '%.json' AND file_path LIKE 'raw/stocks/%'
), ok AS (
  SELECT file_path, symbol, extract_date, json_extract(j, '$."Time Series (Daily)"') AS ts FROM o
  WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'Error Message')
    AND NOT list_contains(json_keys(j), 'Note')
    AND json_type(j, '$."Time Series (Daily)"') = 'OBJECT'
    AND len(json_keys(j, '$."Time Series (Daily)"')) > 0
), t AS (
  SELECT file_path, symbol, extract_date,
         TRY_CAST(CASE WHEN regexp_matches(trim(k), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN trim(k) END AS DATE) AS date,
         TRY_CAST(trim(json_extract_string(ts, '$."' || k || '"."1. open"')) AS DECIMAL(12,4)) AS open_price,
         TRY_CAST(trim(json_extract_string(ts, '$."' || k || '"."2. high"')) AS DECIMAL(12,4)) AS high_price,
         TRY_CAST(trim(json_extract_string(ts, '$."' || k || '"."3. low"')) AS DECIMAL(12,4)) AS low_price,
         TRY_CAST(trim(json_extract_string(ts, '$."' || k || '"."4. close"')) AS DECIMAL(12,4)) AS close_price,
         TRY_CAST(trim(json_extract_string(ts, '$."' || k || '"."5. volume"')) AS BIGINT) AS volume
  FROM (SELECT *, unnest(json_keys(ts)) AS k FROM ok)
), bad AS (
  SELECT DISTINCT file_path FROM t
  WHERE date IS NULL OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL
     OR close_price IS NULL OR volume IS NULL
)
SELECT symbol, date, open_price, high_price, low_price, close_price, volume,
       TIMESTAMP '2027-01-04 18:30:00' AS loaded_at, extract_date
FROM t WHERE file_path NOT IN (SELECT file_path FROM bad)
