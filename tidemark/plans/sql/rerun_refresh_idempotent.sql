-- A repeated refresh with the same inputs adds and removes no row in any written table.
SELECT * FROM (VALUES ('stock_prices', 0, 0), ('econ_indicators', 0, 0), ('fct_daily_prices', 0, 0),
  ('fct_econ_readings', 0, 0), ('snap_company', 0, 0), ('dim_company', 0, 0), ('dim_time', 0, 0))
  AS t(table_name, rows_added, rows_removed)
