-- Indicator fact with exact half-away-from-zero rounding done in integers (values scaled by 10,000).
WITH stg AS (
  SELECT series_id, date AS observation_date, value AS observation_value
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM econ_indicators)
  WHERE rn = 1
), w AS (
  SELECT *, lag(observation_value) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev_value
  FROM stg
), scaled AS (
  SELECT *, CAST(observation_value * 10000 AS HUGEINT) AS v, CAST(prev_value * 10000 AS HUGEINT) AS p
  FROM w
)
SELECT series_id, observation_date, observation_value, prev_value,
  CAST(observation_value - prev_value AS DECIMAL(19,4)) AS change_from_prev,
  CAST(CAST(sign((v - p) * 1000000) * sign(p) * ((2 * abs((v - p) * 1000000) + abs(p))
       // nullif(2 * abs(p), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(28,4)) AS pct_change_from_prev
FROM scaled
