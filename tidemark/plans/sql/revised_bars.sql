-- Bars whose raw rows carry more than one distinct value tuple (NULL equal to NULL).
WITH t AS (
  SELECT symbol, date, open_price, high_price, low_price, close_price, volume,
         min(extract_date) AS fe, max(extract_date) AS le
  FROM stock_prices GROUP BY ALL
)
SELECT symbol, date, count(*) AS n_versions, min(close_price) AS min_close,
       max(close_price) AS max_close, min(fe) AS first_extract, max(le) AS last_extract
FROM t GROUP BY symbol, date HAVING count(*) > 1
