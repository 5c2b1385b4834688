"""Reference SQL (DuckDB dialect) stating what some queries return.

Each `.sql` file in `sql/` computes one query's result over views named after
the input tables.  The tests run them and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# query name -> SQL file that computes its result
ORACLE_FILES = {
    "build_stg_econ_indicators": "stg_econ_indicators.sql",
    "build_fct_daily_prices": "fct_daily_prices.sql",
    "build_fct_econ_readings": "fct_econ_readings.sql",
    "load_row_counts": "load_row_counts.sql",
    "entity_freshness": "entity_freshness.sql",
    "revised_bars": "revised_bars.sql",
    "monthly_price_bars": "monthly_price_bars.sql",
    "latest_n_per_series": "latest_n_per_series.sql",
    "universe_filter_prices": "universe_filter_prices.sql",
    "series_gap_report": "series_gap_report.sql",
    "universe_coverage": "universe_coverage.sql",
    "seed_duplicate_keys": "seed_duplicate_keys.sql",
    "late_landings": "late_landings.sql",
    "landing_scan": "landing_scan.sql",
    "entity_from_path": "entity_from_path.sql",
    "classify_price_payloads": "classify_price_payloads.sql",
    "classify_observation_payloads": "classify_observation_payloads.sql",
    "flatten_price_payload": "flatten_price_payload.sql",
    "drop_missing_observations": "drop_missing_observations.sql",
    "ingest_price_landing": "ingest_price_landing.sql",
    "ingest_indicator_landing": "ingest_indicator_landing.sql",
    "metadata_symbol_mismatch": "metadata_symbol_mismatch.sql",
    "company_snapshot_scd2": "company_snapshot_scd2.sql",
    "company_change_log": "company_change_log.sql",
    "prices_with_company_asof": "prices_with_company_asof.sql",
    "indicator_monthly_mean": "indicator_monthly_mean.sql",
    "calendar_join_trading_days": "calendar_join_trading_days.sql",
    "fct_daily_prices_incremental": "fct_daily_prices_incremental.sql",
    "fct_econ_readings_incremental": "fct_econ_readings_incremental.sql",
    "high_water_mark": "high_water_mark.sql",
    "lookback_context": "lookback_context.sql",
    "repair_incremental_prices": "fct_daily_prices.sql",
    "repair_incremental_readings": "fct_econ_readings.sql",
    "duplicate_load_summary": "duplicate_load_summary.sql",
    "revised_observations": "revised_observations.sql",
    "price_bar_sanity": "price_bar_sanity.sql",
    "latest_n_bars_per_symbol": "latest_n_bars_per_symbol.sql",
    "universe_filter_indicators": "universe_filter_indicators.sql",
    "load_company_seed": "load_company_seed.sql",
    "land_payloads": "land_payloads.sql",
    "ingest_report": "ingest_report.sql",
    "stream_ingest_report": "ingest_report.sql",
    "stream_fct_daily_prices": "fct_daily_prices.sql",
    "stream_fct_econ_readings": "fct_econ_readings.sql",
    "rerun_refresh_idempotent": "rerun_refresh_idempotent.sql",
    "quality_report": "quality_report.sql",
    "close_to_close_returns": "close_to_close_returns.sql",
    "indicator_yoy_change": "indicator_yoy_change.sql",
    "split_adjusted_prices": "split_adjusted_prices.sql",
    "price_revision_causes": "price_revision_causes.sql",
    "plan_price_backfill": "plan_price_backfill.sql",
}


def read_sql(file_name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", file_name).read_text()


def over_models(file_name: str, **models: str) -> str:
    """A file's SQL over tables that other files compute, given as name=file."""
    named = ",\n".join(f"{name} AS ({read_sql(f)})" for name, f in models.items())
    return f"WITH {named}\nSELECT * FROM (\n{read_sql(file_name)}\n)"


def oracle_queries() -> dict[str, str]:
    sql = {name: read_sql(f) for name, f in ORACLE_FILES.items()}
    # the refresh checks raw tables loaded from the landing tables
    sql["warehouse_refresh"] = over_models("quality_report.sql", stock_prices="ingest_price_landing.sql",
                                           econ_indicators="ingest_indicator_landing.sql")
    sql["momentum_backtest"] = over_models("momentum_backtest.sql", split_adjusted_prices="split_adjusted_prices.sql")
    for name in ("market_risk_by_symbol", "closest_peers_by_symbol"):
        sql[name] = over_models(f"{name}.sql", split_adjusted_prices="split_adjusted_prices.sql",
                                close_returns="close_returns.sql")
    return sql
