-- Per trade date and series, the newest reading known that day and the value it has now.
WITH days AS (
    SELECT DISTINCT date AS trade_date FROM stock_prices WHERE date IS NOT NULL
), versions AS (
    SELECT DISTINCT series_id, date, value, loaded_at, extract_date FROM econ_indicators
), known AS (
    SELECT d.trade_date, v.* FROM days d JOIN versions v
      ON v.loaded_at::DATE <= d.trade_date AND v.date <= d.trade_date
    QUALIFY row_number() OVER (PARTITION BY d.trade_date, v.series_id
        ORDER BY v.date DESC, v.loaded_at DESC, v.extract_date DESC NULLS LAST, v.value DESC NULLS LAST) = 1
)
SELECT k.trade_date, k.series_id, k.date AS observation_date, k.value AS value_known,
       s.observation_value AS value_now
FROM known k LEFT JOIN stg_econ_indicators s
  ON s.series_id IS NOT DISTINCT FROM k.series_id AND s.observation_date = k.date
