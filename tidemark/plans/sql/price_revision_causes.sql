-- Why closes differ from the same symbol's extract before.
WITH closes AS (
    SELECT symbol, extract_date, date, close_price FROM stock_prices WHERE extract_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, extract_date, date
                               ORDER BY loaded_at DESC NULLS LAST, close_price DESC NULLS LAST) = 1
), extracts AS (
    SELECT symbol, extract_date, lag(extract_date) OVER (PARTITION BY symbol ORDER BY extract_date) AS previous_extract
    FROM (SELECT DISTINCT symbol, extract_date FROM closes)
), compared AS (
    SELECT e.symbol, e.extract_date, n.date, n.close_price AS new, o.close_price AS old,
           coalesce((SELECT product(s.new_shares / s.old_shares)
                     FROM (SELECT DISTINCT * FROM stock_splits WHERE new_shares > 0 AND old_shares > 0) s
                     WHERE s.symbol = e.symbol AND s.ex_date > n.date AND s.ex_date > e.previous_extract
                       AND s.ex_date <= e.extract_date), 1) AS ratio
    FROM extracts e
    JOIN closes n ON n.symbol = e.symbol AND n.extract_date = e.extract_date
    JOIN closes o ON o.symbol = e.symbol AND o.extract_date = e.previous_extract AND o.date = n.date
    WHERE n.close_price IS NOT NULL AND o.close_price IS NOT NULL
)
SELECT e.symbol, e.extract_date, e.previous_extract, count(c.date) AS n_compared,
       count(*) FILTER (ratio = 1 AND new = old) AS n_unchanged,
       count(*) FILTER (ratio <> 1 AND abs(new - old / ratio) <= 0.01 + 1e-9) AS n_split,
       n_compared - n_unchanged - n_split AS n_corrected
FROM extracts e LEFT JOIN compared c USING (symbol, extract_date)
WHERE e.previous_extract IS NOT NULL
GROUP BY ALL
