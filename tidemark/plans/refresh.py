"""One scheduled warehouse refresh, from landed payloads to checked marts.

Order: load both raw tables from the landing tables (full replace, loaded_at =
as_of) and build or extend both facts from their staging; rebuild the company
history (past seed runs replayed, current seed applied at as_of) and write both
dimensions; these branches are independent and run concurrently.  Then publish
the staging views and run the 18 checks over what was written
(`plans/warehouse.py`).  A failed load or check marks the run failed; every
table stays written.  Rerunning with the same inputs and as_of leaves every
table's rows unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import ingest, models
from tidemark.plans.incremental import PRICES, READINGS
from tidemark.plans.warehouse import WRITTEN_TABLES, Warehouse, build_and_check, full_name, write_run, write_run_status
from tidemark.session import new_run_dir
from tidemark.sources import catalog, tables

DEFAULT_AS_OF = ingest.DEFAULT_AS_OF


@dataclass
class RefreshResult:
    loads: list[ingest.LoadResult]
    report: DataFrame
    failed_checks: int

    @property
    def failed(self) -> bool:
        return self.failed_checks > 0 or any(load.failed for load in self.loads)

    def raise_if_failed(self) -> None:
        """Fail the run (after every table was written) when a load or a check failed."""
        if self.failed:
            loads = ", ".join(f"{x.feed}: {x.quarantined} quarantined" for x in self.loads)
            raise RefreshFailed(f"{self.failed_checks} checks failed; {loads}")


class RefreshFailed(RuntimeError):
    """A refresh whose loads quarantined payloads or whose checks found failures."""


def refresh(spark: SparkSession, price_landing: DataFrame, indicator_landing: DataFrame,
            seed: DataFrame, seed_runs: DataFrame, universe: DataFrame, warehouse: str,
            as_of: dt.datetime = DEFAULT_AS_OF, named: bool = False) -> RefreshResult:
    """One scheduled run: load both raw tables, then build and check the models.

    Each feed's branch loads its raw table and extends its fact; the branches and
    the company history run as concurrent Spark jobs (see `warehouse.build_and_check`).
    Facts and company history go on from what the last run left.  Every run adds a report
    to `run_history`, also one that breaks off.  With `named`, all tables can be read by name.
    """
    wh = Warehouse(spark, warehouse, named)

    def prices():
        load = ingest.load_price_landing(spark, price_landing, wh.table("stock_prices"),
                                         f"{wh.path}/quarantine/stocks", as_of)
        return load, models.stg_stock_prices(wh.table("stock_prices").read())

    def readings():
        load = ingest.load_indicator_landing(spark, indicator_landing, wh.table("econ_indicators"),
                                             f"{wh.path}/quarantine/econ", as_of)
        return load, models.stg_econ_indicators(wh.table("econ_indicators").read())

    try:
        if named:
            wh.create_names()
        built = build_and_check(spark, wh, prices, readings, seed, seed_runs, universe, as_of)
    except Exception:
        write_run(wh, as_of)
        raise
    write_run(wh, as_of, built.loads, built.failed_checks)
    for load in built.loads:
        ingest.write_load_report(spark, load, f"{wh.path}/load_report/{load.feed}")
    result = RefreshResult(built.loads, built.report, built.failed_checks)
    write_run_status(spark, f"{wh.path}/run_status", result.failed, result.failed_checks,
                     sum(load.quarantined for load in result.loads))
    return result


def refresh_from_root(spark: SparkSession, root: str, warehouse: str,
                      as_of: dt.datetime = DEFAULT_AS_OF, named: bool = False) -> RefreshResult:
    return refresh(spark, tables.price_landing(spark, root), tables.indicator_landing(spark, root),
                   tables.companies(spark, root), tables.company_seed_runs(spark, root),
                   tables.tracked_universe(spark, root), warehouse, as_of, named)


PUBLISHED = (*catalog.RAW_TABLES, "companies", "stg_stock_prices", "stg_econ_indicators", "snap_company",
             "dim_company", "dim_time", PRICES.name, READINGS.name)


def named_tables(spark: SparkSession) -> DataFrame:
    """What each published name holds: namespace, table_name, kind (table or view) and n_rows."""
    def held(table: str) -> DataFrame:
        name = full_name(table)
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        return spark.table(name).agg(F.lit(name.split(".")[0]).alias("namespace"), F.lit(table).alias("table_name"),
                                     F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n_rows"))
    return reduce(DataFrame.unionByName, map(held, PUBLISHED))


def publish_named_tables(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Run one refresh whose tables are readable by name, and report what each name holds."""
    refresh_from_root(spark, root, warehouse or new_run_dir(spark, "warehouse"), as_of, named=True)
    return named_tables(spark)


def warehouse_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """Run one refresh into a fresh warehouse folder and return its check report."""
    result = refresh_from_root(spark, root, warehouse or new_run_dir(spark, "warehouse"), as_of)
    return result.report


def rerun_refresh_idempotent(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Run the refresh twice with the same inputs; count rows each written table gained or lost."""
    path = warehouse or new_run_dir(spark, "warehouse")
    refresh_from_root(spark, root, path, as_of)
    wh = Warehouse(spark, path)
    first = {name: wh.table(name).read() for name in WRITTEN_TABLES}
    refresh_from_root(spark, root, path, as_of)
    rows = []
    for name in WRITTEN_TABLES:
        second = wh.table(name).read()
        rows.append((name, second.exceptAll(first[name]).count(),
                     first[name].exceptAll(second).count()))
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_removed bigint")
