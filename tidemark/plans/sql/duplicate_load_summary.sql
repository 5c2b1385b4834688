-- Per symbol: raw rows, staged keys, extra exact copies and keys with conflicting values.
WITH keys AS (
  SELECT symbol, date, count(*) AS raw,
         count(DISTINCT (open_price, high_price, low_price, close_price, volume, loaded_at, extract_date)) AS distinct_rows,
         count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS n_tuples
  FROM stock_prices GROUP BY symbol, date
)
SELECT symbol, sum(raw) AS raw_rows, count(*) AS staged_keys,
       sum(raw - distinct_rows) AS extra_copies, count(*) FILTER (WHERE n_tuples > 1) AS conflicting_keys
FROM keys GROUP BY symbol
