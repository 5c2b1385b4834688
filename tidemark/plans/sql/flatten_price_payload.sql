-- Typed bars of every ok price payload; an entry with a missing or untypable field gives no row.
WITH o AS (
  SELECT regexp_replace(split_part(file_path, '/', -1), '\.json$', '') AS symbol,
         TRY_CAST(CASE WHEN regexp_matches(split_part(file_path, '/', -2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN split_part(file_path, '/', -2) END AS DATE) AS extract_date,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM price_landing WHERE file_path LIKE '%.json'
), ok AS (
  SELECT symbol, extract_date, json_extract(j, '$."Time Series (Daily)"') AS ts FROM o
  WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'Error Message')
    AND NOT list_contains(json_keys(j), 'Note')
    AND json_type(j, '$."Time Series (Daily)"') = 'OBJECT'
    AND len(json_keys(j, '$."Time Series (Daily)"')) > 0
), e AS (
  SELECT symbol, extract_date, k, json_extract(ts, '$."' || k || '"') AS bar
  FROM (SELECT *, unnest(json_keys(ts)) AS k FROM ok)
), t AS (
  SELECT symbol, extract_date,
         TRY_CAST(CASE WHEN regexp_matches(trim(k), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN trim(k) END AS DATE) AS date,
         TRY_CAST(trim(json_extract_string(bar, '$."1. open"')) AS DECIMAL(12,4)) AS open_price,
         TRY_CAST(trim(json_extract_string(bar, '$."2. high"')) AS DECIMAL(12,4)) AS high_price,
         TRY_CAST(trim(json_extract_string(bar, '$."3. low"')) AS DECIMAL(12,4)) AS low_price,
         TRY_CAST(trim(json_extract_string(bar, '$."4. close"')) AS DECIMAL(12,4)) AS close_price,
         TRY_CAST(trim(json_extract_string(bar, '$."5. volume"')) AS BIGINT) AS volume
  FROM e
)
SELECT symbol, date, open_price, high_price, low_price, close_price, volume, extract_date FROM t
WHERE date IS NOT NULL AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
  AND close_price IS NOT NULL AND volume IS NOT NULL
