-- Span of staged dates and the longest gap between consecutive dates, per entity.
WITH d AS (
  SELECT DISTINCT 'stocks' AS feed, symbol AS entity, date AS d FROM stock_prices
  UNION ALL
  SELECT DISTINCT 'econ', series_id, date FROM econ_indicators
), g AS (
  SELECT *, d - lag(d) OVER (PARTITION BY feed, entity ORDER BY d) AS gap FROM d
)
SELECT feed, entity, count(*) AS n_dates, min(d) AS first_date, max(d) AS last_date,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY feed, entity
