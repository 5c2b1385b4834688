"""Incremental runs of the fact tables, their diagnostics and their repair.

A "first run" sees the raw rows extracted up to a cut date; the second run sees
everything.  The first run's fact is written to a fact table; the second run
extends, merges into or repairs it.  Bars without an extract date reach up to the
newest trade date, so runs that extend the price fact past its mark leave them to
the second run.  Merges, repairs and the indicator runs see them from the first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.operators import incremental as inc
from tidemark.operators.dedup import (PRICE_ORDER, READING_ORDER, stage_econ_indicators,
                                      stage_stock_prices)
from tidemark.operators.joins import keyed_upsert
from tidemark.operators.series import price_metrics, reading_metrics
from tidemark.session import new_run_dir, shared_dir
from tidemark.sources import tables
from tidemark.sources.fact_store import FactTable

DEFAULT_CUT = dt.date(2026, 10, 30)
DEFAULT_SINCE = dt.date(2026, 10, 1)


@dataclass(frozen=True)
class FactSpec:
    """How one fact is staged, computed and keyed."""
    name: str
    schema: T.StructType
    raw: Callable[[SparkSession, str], DataFrame]
    stage: Callable[..., DataFrame]
    metrics: Callable[..., DataFrame]
    entity: str
    raw_date: str
    date_col: str
    lookback_days: int
    inputs: Sequence[str]
    raw_schema: T.StructType
    order: Sequence[str]
    #: So many later rows depend on a row: the longest average, or the change from the row before.
    reach: int
    period_years: int = 1

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.date_col]

    def table(self, spark: SparkSession, path: str, name: str | None = None) -> FactTable:
        """The fact's stored table, partitioned by periods of its date."""
        return FactTable(spark, path, self.schema, self.date_col, self.period_years, name)


PRICES = FactSpec("fct_daily_prices", schemas.FCT_DAILY_PRICES, tables.stock_prices,
                  stage_stock_prices, price_metrics, "symbol", "date", "trade_date", 30,
                  ("open_price", "high_price", "low_price", "close_price", "volume"),
                  schemas.STOCK_PRICES, PRICE_ORDER, reach=19)
# Readings are sparse (monthly and quarterly series reach back decades): ten-year partitions.
READINGS = FactSpec("fct_econ_readings", schemas.FCT_ECON_READINGS, tables.econ_indicators,
                    stage_econ_indicators, reading_metrics, "series_id", "date",
                    "observation_date", 7, ("observation_value",), schemas.ECON_INDICATORS,
                    READING_ORDER, reach=1, period_years=10)


# ---------------------------------------------------------------- runs on a stored table


def extend(table: FactTable, staged: DataFrame, spec: FactSpec) -> None:
    """One scheduled run: full build when the table is absent or empty, else append past the mark.

    Restartable: the mark comes from committed runs only, and the run's key is
    derived from the mark, so a restart after a stop rewrites the same
    uncommitted folder and commits it; after a completed run the mark has moved
    and the rerun adds nothing.
    """
    mark = inc.high_water_mark(table.latest_year_rows(), spec.date_col) if table.exists() else None
    if mark is None:
        table.write_base(spec.metrics(staged), key="full")
        return
    delta = inc.scheduled_delta(staged, spec.date_col, mark, spec.lookback_days, spec.metrics)
    table.append(delta, key=f"after{mark:%Y%m%d}")


def first_run_table(spark: SparkSession, root: str, spec: FactSpec, cut: dt.date,
                    folder: str | None = None, undated: bool = True) -> FactTable:
    table = spec.table(spark, f"{folder or new_run_dir(spark, spec.name)}/{spec.name}")
    extend(table, spec.stage(inc.first_run_rows(spec.raw(spark, root), cut, undated)), spec)
    return table


def staged_all(spark: SparkSession, root: str, spec: FactSpec) -> DataFrame:
    return spec.stage(spec.raw(spark, root))


def second_run(spark: SparkSession, root: str, spec: FactSpec, cut: dt.date,
               folder: str | None = None, undated: bool = True) -> FactTable:
    table = first_run_table(spark, root, spec, cut, folder, undated)
    extend(table, staged_all(spark, root, spec), spec)
    return table


# ---------------------------------------------------------------- jobs


def fct_daily_prices_incremental(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                                 folder: str | None = None) -> DataFrame:
    return second_run(spark, root, PRICES, cut, folder, undated=False).read()


def fct_econ_readings_incremental(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                                  folder: str | None = None) -> DataFrame:
    return second_run(spark, root, READINGS, cut, folder).read()


def fct_daily_prices_incremental_by_symbol(spark: SparkSession, root: str,
                                           cut: dt.date = DEFAULT_CUT,
                                           folder: str | None = None) -> DataFrame:
    """Second run with one mark per symbol: each symbol appends its own rows past its latest date."""
    table = first_run_table(spark, root, PRICES, cut, folder, undated=False)
    delta = inc.per_entity_delta(staged_all(spark, root, PRICES), table.read(), PRICES.entity,
                                 PRICES.date_col, PRICES.lookback_days, PRICES.metrics)
    table.append(delta, key="bysymbol")
    return table.read()


def high_water_mark(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT) -> DataFrame:
    """The mark of each first-run fact: its greatest date over the whole table."""
    def mark(spec: FactSpec, undated: bool) -> DataFrame:
        # staging keeps one row of every date, so the raw rows have the fact's greatest date
        return inc.first_run_rows(spec.raw(spark, root), cut, undated).agg(
            F.lit(spec.name).alias("fact"), F.max(spec.raw_date).alias("mark"))
    return mark(PRICES, undated=False).unionByName(mark(READINGS, undated=True))


def lookback_context(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                     days: int = PRICES.lookback_days) -> DataFrame:
    mark = inc.high_water_mark(inc.first_run_rows(PRICES.raw(spark, root), cut, undated=False), PRICES.raw_date)
    staged = staged_all(spark, root, PRICES)
    return staged if mark is None else inc.lookback(staged, PRICES.date_col, mark, days)


def late_rows_dropped(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT) -> DataFrame:
    result = fct_daily_prices_incremental(spark, root, cut)
    stored = result.select(*PRICES.keys, F.lit(True).alias("_present"),
                           *[F.col(c).alias(f"_r_{c}") for c in PRICES.inputs])
    j = staged_all(spark, root, PRICES).join(stored, PRICES.keys, "left")
    differs = F.lit(False)
    for c in PRICES.inputs:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    reason = F.when(F.col("_present").isNull(), "not_after_mark").when(differs, "revision")
    return j.select(*PRICES.keys, reason.alias("reason")).where(F.col("reason").isNotNull())


def incremental_vs_full_diff(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT) -> DataFrame:
    keys = PRICES.keys
    values = [c for c in schemas.columns(PRICES.schema) if c not in keys]
    full = PRICES.metrics(staged_all(spark, root, PRICES)).select(
        *keys, F.lit(True).alias("in_full"), *[F.col(c).alias(f"_f_{c}") for c in values])
    incr = fct_daily_prices_incremental(spark, root, cut).select(
        *keys, F.lit(True).alias("in_incremental"), *[F.col(c).alias(f"_i_{c}") for c in values])
    j = full.join(incr, keys, "full_outer")
    both = F.col("in_full").isNotNull() & F.col("in_incremental").isNotNull()
    names = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"_f_{c}").eqNullSafe(F.col(f"_i_{c}")), F.lit(c)) for c in values])))
    differing = F.when(both, names).otherwise(F.array().cast("array<string>"))
    flagged = j.select(*keys, F.coalesce("in_full", F.lit(False)).alias("in_full"),
                       F.coalesce("in_incremental", F.lit(False)).alias("in_incremental"),
                       differing.alias("differing"))
    one_side = ~(F.col("in_full") & F.col("in_incremental"))
    return flagged.where(one_side | (F.size("differing") > 0))


def upsert(table: FactTable, delta: DataFrame, spec: FactSpec, key: str) -> DataFrame:
    """Merge `delta` by key, rewriting only the years it touches (one patch commit).

    The delta is computed once, into a checkpoint, and returned from there.
    """
    shared_dir(table.spark)
    delta = delta.checkpoint(eager=True)
    years = [r[0] for r in delta.select(table.period_of(F.col(spec.date_col))).distinct().collect()]
    if years:
        table.patch(keyed_upsert(table.read(years=years), delta, spec.keys), key=key)
    return delta


def _upsert(spark: SparkSession, root: str, spec: FactSpec, cut: dt.date, since: dt.date,
            folder: str | None) -> DataFrame:
    table = first_run_table(spark, root, spec, cut, folder)
    delta = spec.metrics(staged_all(spark, root, spec)).where(F.col(spec.date_col) >= F.lit(since))
    upsert(table, delta, spec, key=f"upsert{since:%Y%m%d}")
    return table.read()


def keyed_upsert_prices(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                        since: dt.date = DEFAULT_SINCE, folder: str | None = None) -> DataFrame:
    return _upsert(spark, root, PRICES, cut, since, folder)


def keyed_upsert_readings(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                          since: dt.date = DEFAULT_SINCE, folder: str | None = None) -> DataFrame:
    return _upsert(spark, root, READINGS, cut, since, folder)


def repair(table: FactTable, staged: DataFrame, spec: FactSpec) -> DataFrame:
    """Upsert exactly the fact rows that a full rebuild over `staged` would change or add."""
    unsure = table.appended().agg(F.min(spec.date_col)).first()[0]
    delta = inc.repair_delta(staged, table.read(), spec.keys, spec.metrics, spec.inputs, spec.reach, unsure)
    return upsert(table, delta, spec, key="repair")


def _repair_job(spark: SparkSession, root: str, spec: FactSpec, cut: dt.date,
                folder: str | None) -> DataFrame:
    table = first_run_table(spark, root, spec, cut, folder)
    repair(table, staged_all(spark, root, spec), spec)
    return table.read()


def repair_incremental_prices(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                              folder: str | None = None) -> DataFrame:
    return _repair_job(spark, root, PRICES, cut, folder)


def repair_incremental_readings(spark: SparkSession, root: str, cut: dt.date = DEFAULT_CUT,
                                folder: str | None = None) -> DataFrame:
    return _repair_job(spark, root, READINGS, cut, folder)


def _replay(spark: SparkSession, root: str, spec: FactSpec, folder: str | None) -> DataFrame:
    """Every scheduled run's delta in one job, written as one partition per run."""
    shared_dir(spark)
    raw = spec.raw(spark, root)
    deltas = inc.replay_scheduled(
        raw, inc.run_marks(raw, spec.raw_date).checkpoint(eager=True), spec.raw_date, spec.lookback_days,
        lambda df: spec.stage(df, group=["run"]), spec.date_col,
        lambda df: spec.metrics(df, group=["run"]), spec.entity)
    path = f"{folder or new_run_dir(spark, spec.name + '_replay')}/{spec.name}"
    (deltas.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("run").parquet(path))
    return spark.read.schema(spec.schema).parquet(path).select(schemas.columns(spec.schema))


def replay_incremental_prices(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _replay(spark, root, PRICES, folder)


def replay_incremental_readings(spark: SparkSession, root: str,
                                folder: str | None = None) -> DataFrame:
    return _replay(spark, root, READINGS, folder)
