"""The warehouse's 18 checks, run after the models have been written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import company, models
from tidemark.plans.warehouse import Warehouse, build_and_check, warehouse_checks, write_run_status
from tidemark.session import new_run_dir
from tidemark.sources import tables

__all__ = ["quality_report", "failed_checks", "warehouse_checks"]


def quality_report(spark: SparkSession, root: str, folder: str | None = None,
                   as_of: dt.datetime = company.DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """Write the models built from the raw tables, then check them; return the check report.

    The row under `run_status` marks the run failed when a check failed; the models stay written.
    """
    wh = Warehouse(spark, folder or new_run_dir(spark, "checked_models"))
    built = build_and_check(
        spark, wh,
        lambda: (None, models.stg_stock_prices(tables.stock_prices(spark, root))),
        lambda: (None, models.stg_econ_indicators(tables.econ_indicators(spark, root))),
        tables.companies(spark, root), tables.company_seed_runs(spark, root),
        tables.tracked_universe(spark, root), as_of)
    write_run_status(spark, f"{wh.path}/run_status", built.failed_checks > 0, built.failed_checks, 0)
    return built.report


def failed_checks(report: DataFrame) -> DataFrame:
    return report.where(F.col("failures") > 0)
