-- Staged readings of the series configured for the indicator feed (exact match, each row once).
WITH stg AS (
  SELECT series_id, date AS observation_date, value AS observation_value, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM econ_indicators)
  WHERE rn = 1
)
SELECT * FROM stg WHERE series_id IN (SELECT entity_id FROM tracked_universe WHERE feed = 'econ')
