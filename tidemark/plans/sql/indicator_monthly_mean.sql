-- Monthly count, mean (exact sum over count, as a double), min and max per series.
WITH stg AS (
  SELECT series_id, date AS observation_date, value AS observation_value
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM econ_indicators) WHERE rn = 1
), g AS (
  SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
         count(observation_value) AS n,
         sum(observation_value) AS s,
         min(observation_value) AS min_value, max(observation_value) AS max_value
  FROM stg GROUP BY ALL
)
SELECT series_id, month, n,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS mean_value,
       min_value, max_value
FROM g
