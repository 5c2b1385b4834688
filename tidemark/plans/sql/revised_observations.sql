-- Observations reported with more than one value, with the value staging keeps.
WITH stg AS (
  SELECT series_id, date AS observation_date, value AS observation_value, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM econ_indicators)
  WHERE rn = 1
),
g AS (
  SELECT series_id, date, count(DISTINCT struct_pack(v := value)) AS n_versions, min(value) AS min_value,
         max(value) AS max_value, min(extract_date) AS first_extract, max(extract_date) AS last_extract
  FROM econ_indicators GROUP BY series_id, date
)
SELECT g.*, s.observation_value AS latest_value
FROM g JOIN stg s ON s.series_id = g.series_id AND s.observation_date = g.date
WHERE n_versions > 1
