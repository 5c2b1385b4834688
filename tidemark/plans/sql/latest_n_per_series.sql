-- The 365 newest staged observations of each series, ranked from the newest.
WITH stg AS (
  SELECT series_id, date AS observation_date, value AS observation_value, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date
      ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM econ_indicators) WHERE rn = 1
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS INTEGER) AS rank
  FROM stg) WHERE rank <= 365
