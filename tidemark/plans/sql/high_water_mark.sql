-- Greatest date of each first-run fact table (one mark per table).
SELECT 'fct_daily_prices' AS fact, max(date) AS mark FROM stock_prices
WHERE extract_date <= DATE '2026-10-30'
UNION ALL
SELECT 'fct_econ_readings', max(date) FROM econ_indicators
WHERE extract_date IS NULL OR extract_date <= DATE '2026-10-30'
