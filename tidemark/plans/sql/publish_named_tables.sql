-- What each name holds after the first refresh.
SELECT 'staging' AS namespace, 'stock_prices' AS table_name, 'table' AS kind, count(*) AS n_rows FROM stock_prices
UNION ALL SELECT 'staging', 'econ_indicators', 'table', count(*) FROM econ_indicators
UNION ALL SELECT 'analytics', 'companies', 'table', count(*) FROM companies
UNION ALL SELECT 'analytics', 'stg_stock_prices', 'view', count(*) FROM stg_stock_prices
UNION ALL SELECT 'analytics', 'stg_econ_indicators', 'view', count(*) FROM stg_econ_indicators
UNION ALL SELECT 'analytics', 'snap_company', 'table', count(*) FROM snap_company
UNION ALL SELECT 'analytics', 'dim_company', 'table', count(*) FROM snap_company
UNION ALL SELECT 'analytics', 'dim_time', 'table', count(*) FROM range(3650)
UNION ALL SELECT 'analytics', 'fct_daily_prices', 'table', count(*) FROM stg_stock_prices
UNION ALL SELECT 'analytics', 'fct_econ_readings', 'table', count(*) FROM stg_econ_indicators
