-- Each staged reading against the series' latest reading on or before the date a year earlier.
WITH stg AS (
  SELECT series_id, date AS observation_date, value AS observation_value
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM econ_indicators)
  WHERE rn = 1
), probes AS (
  SELECT *, CAST(observation_date - INTERVAL 12 MONTH AS DATE) AS year_ago FROM stg
), j AS (
  SELECT p.series_id, p.observation_date, p.observation_value,
         s.observation_date AS prior_date, s.observation_value AS prior_value
  FROM probes p ASOF LEFT JOIN stg s
    ON p.series_id = s.series_id AND p.year_ago >= s.observation_date
), scaled AS (
  SELECT *, CAST(observation_value * 10000 AS HUGEINT) AS v, CAST(prior_value * 10000 AS HUGEINT) AS q
  FROM j
)
SELECT series_id, observation_date, observation_value, prior_date, prior_value,
  CAST(CAST(sign((v - q) * 1000000) * sign(q) * ((2 * abs((v - q) * 1000000) + abs(q))
       // nullif(2 * abs(q), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(28,4)) AS yoy_change_pct
FROM scaled
