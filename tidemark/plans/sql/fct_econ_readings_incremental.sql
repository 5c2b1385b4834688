-- Second scheduled run of the indicator fact with a 7-day lookback context.
WITH first_rows AS (SELECT * FROM econ_indicators WHERE extract_date IS NULL OR extract_date <= DATE '2026-10-30'),
stg1 AS (
  SELECT series_id, date AS observation_date, value AS observation_value, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM first_rows)
  WHERE rn = 1
),
target_w AS (
  SELECT *, CAST(observation_value * 10000 AS HUGEINT) AS v, CAST(prev_value * 10000 AS HUGEINT) AS p
  FROM (SELECT *, lag(observation_value) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev_value
        FROM stg1)
), target AS (
  SELECT series_id, observation_date, observation_value, prev_value,
    CAST(observation_value - prev_value AS DECIMAL(19,4)) AS change_from_prev,
    CAST(CAST(sign((v - p) * 1000000) * sign(p) * ((2 * abs((v - p) * 1000000) + abs(p))
         // nullif(2 * abs(p), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(28,4)) AS pct_change_from_prev
  FROM target_w
),
stg2 AS (
  SELECT series_id, date AS observation_date, value AS observation_value, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM econ_indicators)
  WHERE rn = 1
),
mark AS (SELECT max(observation_date) AS m FROM target),
ctx AS (SELECT * FROM stg2 WHERE observation_date >= (SELECT m FROM mark) - INTERVAL 7 DAY),
calc_w AS (
  SELECT *, CAST(observation_value * 10000 AS HUGEINT) AS v, CAST(prev_value * 10000 AS HUGEINT) AS p
  FROM (SELECT *, lag(observation_value) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev_value
        FROM ctx)
), calc AS (
  SELECT series_id, observation_date, observation_value, prev_value,
    CAST(observation_value - prev_value AS DECIMAL(19,4)) AS change_from_prev,
    CAST(CAST(sign((v - p) * 1000000) * sign(p) * ((2 * abs((v - p) * 1000000) + abs(p))
         // nullif(2 * abs(p), 0)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(28,4)) AS pct_change_from_prev
  FROM calc_w
),
result AS (
  SELECT series_id, observation_date, observation_value, prev_value, change_from_prev, pct_change_from_prev FROM target
  UNION ALL
  SELECT series_id, observation_date, observation_value, prev_value, change_from_prev, pct_change_from_prev FROM calc WHERE observation_date > (SELECT m FROM mark)
)
SELECT series_id, observation_date, observation_value, prev_value, change_from_prev, pct_change_from_prev FROM result
