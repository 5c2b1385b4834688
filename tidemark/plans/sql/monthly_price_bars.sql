-- One monthly bar per symbol from the staged daily bars.
WITH stg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST,
               open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
    FROM stock_prices) WHERE rn = 1
), m AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
         row_number() OVER (PARTITION BY symbol, date_trunc('month', date) ORDER BY date) AS first_rn,
         row_number() OVER (PARTITION BY symbol, date_trunc('month', date) ORDER BY date DESC) AS last_rn
  FROM stg
)
SELECT symbol, month,
       max(CASE WHEN first_rn = 1 THEN open_price END) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       max(CASE WHEN last_rn = 1 THEN close_price END) AS close_price,
       sum(volume) AS volume, count(*) AS bars
FROM m GROUP BY symbol, month
