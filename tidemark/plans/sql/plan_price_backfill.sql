-- Market days without a close, and the request that brings them back.
WITH days AS (
    SELECT DISTINCT date FROM stock_prices WHERE isodow(date) <= 5
), wanted AS (
    SELECT entity_id AS symbol, (SELECT min(date) FROM stock_prices p WHERE p.symbol = entity_id) AS first
    FROM (SELECT DISTINCT entity_id FROM tracked_universe WHERE feed = 'stocks')
), missing AS (
    SELECT w.symbol, d.date FROM wanted w JOIN days d ON d.date > w.first
    ANTI JOIN (SELECT symbol, date FROM stock_prices WHERE close_price IS NOT NULL) p
      ON p.symbol = w.symbol AND p.date = d.date
)
SELECT w.symbol, CASE WHEN w.first IS NOT NULL THEN count(m.date) END AS missing_days,
       min(m.date) AS first_missing, max(m.date) AS last_missing,
       CASE WHEN w.first IS NULL
              OR min(m.date) < (SELECT min(date) FROM (SELECT date FROM days ORDER BY date DESC LIMIT 100)) THEN 'full'
            WHEN count(m.date) > 0 THEN 'compact' ELSE 'none' END AS request
FROM wanted w LEFT JOIN missing m USING (symbol)
GROUP BY w.symbol, w.first
