"""The warehouse's written models and the checks run over them.

`build_and_check` writes both facts (built in full when absent, else extended
incrementally), the company history and both dimensions, then runs the 18 checks
over the stored tables.  The price, indicator and company branches are
independent and are submitted from separate driver threads, so Spark runs their
jobs side by side; the checks start only after every branch has written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import calendar, scd2
from tidemark.operators.dedup import PRICE_ORDER, READING_ORDER
from tidemark.operators.joins import configured_ids
from tidemark.operators.quality import ModelChecks, run_checks
from tidemark.plans import company
from tidemark.plans.incremental import PRICES, READINGS, FactSpec, extend
from tidemark.sources import catalog
from tidemark.sources.fact_store import FactTable

WRITTEN_TABLES = ("stock_prices", "econ_indicators", "fct_daily_prices", "fct_econ_readings",
                  "snap_company", "dim_company", "dim_time")


class Warehouse:
    """The tables a run writes, under one folder.

    With `named`, analysts read them by name: the raw tables in the namespace `staging`, the company
    seed, the staging views, the facts, the company history and both dimensions in `analytics`.
    """

    def __init__(self, spark: SparkSession, path: str, named: bool = False):
        self.spark, self.path, self.named = spark, path.rstrip("/"), named
        self.tables = {
            "companies": schemas.COMPANIES,
            "stock_prices": schemas.STOCK_PRICES, "econ_indicators": schemas.ECON_INDICATORS,
            "fct_daily_prices": schemas.FCT_DAILY_PRICES,
            "fct_econ_readings": schemas.FCT_ECON_READINGS,
            "snap_company": schemas.SNAP_COMPANY, "dim_company": schemas.DIM_COMPANY,
            "dim_time": calendar.dim_time(spark, days=1).schema,
        }

    def table(self, name: str) -> FactTable:
        path, shown = f"{self.path}/{name}", full_name(name) if self.named else None
        for spec in (PRICES, READINGS):
            if name == spec.name:
                return spec.table(self.spark, path, shown)
        return FactTable(self.spark, path, self.tables[name], name=shown)

    def create_names(self) -> None:
        """Create both namespaces, the raw tables and the staging views, where they are absent."""
        catalog.create_raw_tables(self.spark, catalog.RAW, self.path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.MODELS}")
        for view, raw, keys, order, renamed in (
                ("stg_stock_prices", "stock_prices", ["symbol", "date"], PRICE_ORDER, {"date": "trade_date"}),
                ("stg_econ_indicators", "econ_indicators", ["series_id", "date"], READING_ORDER,
                 {"date": "observation_date", "value": "observation_value"})):
            columns = {c: renamed.get(c, c) for c in schemas.columns(self.tables[raw]) if c != "extract_date"}
            catalog.create_latest_view(self.spark, full_name(view), full_name(raw), keys, order, columns)


def full_name(table: str) -> str:
    """The name of a table or view with its namespace."""
    return f"{catalog.RAW if table in catalog.RAW_TABLES else catalog.MODELS}.{table}"


def warehouse_checks(stg_prices: DataFrame, stg_readings: DataFrame, fct_prices: DataFrame,
                     fct_readings: DataFrame, dim_company: DataFrame, dim_time: DataFrame,
                     universe: DataFrame) -> list[ModelChecks]:
    """The 18 checks: not_null, unique and accepted_values over the six models."""
    return [
        ModelChecks("stg_stock_prices", stg_prices, ["symbol", "trade_date", "close_price"]),
        ModelChecks("stg_econ_indicators", stg_readings,
                    ["series_id", "observation_date", "observation_value"]),
        ModelChecks("fct_daily_prices", fct_prices, ["symbol", "trade_date", "daily_return_pct"],
                    accepted={"symbol": configured_ids(universe, "stocks")}),
        ModelChecks("fct_econ_readings", fct_readings, ["series_id", "observation_date"],
                    accepted={"series_id": configured_ids(universe, "econ")}),
        ModelChecks("dim_company", dim_company, ["company_key", "symbol"], unique=["company_key"]),
        ModelChecks("dim_time", dim_time, ["date_day"], unique=["date_day"]),
    ]


@dataclass
class Built:
    """What one build wrote: the branch results and the stored check report."""
    loads: list
    report: DataFrame
    failed_checks: int


def _fact_branch(wh: Warehouse, spec: FactSpec, source: Callable[[], tuple[object, DataFrame]]):
    load, staged = source()
    extend(wh.table(spec.name), staged, spec)
    return load, staged


def _company_branch(spark: SparkSession, wh: Warehouse, seed: DataFrame, seed_runs: DataFrame,
                    as_of: dt.datetime) -> None:
    """Carry the stored history on by this run's seed; the first run replays the past seeds before it."""
    wh.table("companies").write_base(seed)
    snap = wh.table("snap_company")
    company.extend_history(snap, seed, as_of, seed_runs)
    wh.table("dim_company").write_base(scd2.dimension(snap.read()))
    wh.table("dim_time").write_base(calendar.dim_time(spark))


def build_and_check(spark: SparkSession, wh: Warehouse,
                    price_source: Callable[[], tuple[object, DataFrame]],
                    reading_source: Callable[[], tuple[object, DataFrame]],
                    seed: DataFrame, seed_runs: DataFrame, universe: DataFrame,
                    as_of: dt.datetime) -> Built:
    """Write the facts, company history and dimensions, then check what was written.

    Each source returns (its load result or None, the staged rows of its feed).
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        prices = pool.submit(_fact_branch, wh, PRICES, price_source)
        readings = pool.submit(_fact_branch, wh, READINGS, reading_source)
        companies = pool.submit(_company_branch, spark, wh, seed, seed_runs, as_of)
        (price_load, stg_p), (reading_load, stg_r) = prices.result(), readings.result()
        companies.result()
    stg_p.createOrReplaceTempView("stg_stock_prices")
    stg_r.createOrReplaceTempView("stg_econ_indicators")
    checks = warehouse_checks(stg_p, stg_r, wh.table("fct_daily_prices").read(),
                              wh.table("fct_econ_readings").read(), wh.table("dim_company").read(),
                              wh.table("dim_time").read(), universe)
    report_path = f"{wh.path}/quality_report"
    run_checks(checks).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    failed = report.where(F.col("failures") > 0).count()
    loads = [x for x in (price_load, reading_load) if x is not None]
    return Built(loads, report, failed)


#: What a run leaves about itself.  A run that broke off has no figures.
RUN = "as_of timestamp_ntz, price_rows long, indicator_rows long, quarantined long, failed_checks long, failed boolean"


def write_run(wh: Warehouse, as_of: dt.datetime, loads: list | None = None, failed_checks: int | None = None) -> None:
    """Store one run's report beside those of earlier runs; only a rerun of the same time replaces its own."""
    rows = {load.feed: load.rows for load in loads or []}
    quarantined = None if loads is None else sum(load.quarantined for load in loads)
    row = (as_of, rows.get("stocks"), rows.get("econ"), quarantined, failed_checks,
           loads is None or quarantined > 0 or failed_checks > 0)
    (wh.spark.createDataFrame([row], RUN).coalesce(1).write.mode("overwrite")
     .parquet(f"{wh.path}/runs/{as_of:%Y%m%dT%H%M%S%f}"))


def run_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per run of a warehouse, from the reports that the runs wrote."""
    return spark.read.schema(RUN).option("recursiveFileLookup", "true").parquet(f"{warehouse.rstrip('/')}/runs")


def write_run_status(spark: SparkSession, path: str, failed: bool, failed_checks: int,
                     quarantined: int) -> None:
    """One row that says whether the run failed, and what by."""
    spark.createDataFrame([(failed, failed_checks, quarantined)],
                          "failed boolean, failed_checks bigint, quarantined bigint") \
        .write.mode("overwrite").parquet(path)
