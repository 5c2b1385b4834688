"""Company seed, type-2 company history, dimensions and the joins that use them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.times import ntz_literal
from tidemark.operators import calendar, scd2
from tidemark.operators.joins import version_in_force
from tidemark.plans import models
from tidemark.session import new_run_dir
from tidemark.sources import tables
from tidemark.sources.fact_store import FactTable

DEFAULT_SNAPSHOT_AT = dt.datetime(2027, 1, 4, 18, 0, 0)
SEED_COLUMNS = schemas.columns(schemas.COMPANIES)


# ---------------------------------------------------------------- seed


def read_seed_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a seed CSV: the seed's columns, `n_fields`, `loaded` and, if refused, its text as `record`.

    A record with another number of fields than the header is refused, since nobody can tell which field is
    missing: only its symbol is kept.  Text stays as written; an empty field is NULL, a quoted empty one isn't.
    People edit the file by hand, so it is small enough for one task.
    """
    quoted_empty = "\0"  # read as something else than "", which would become NULL
    reader = (spark.read.option("emptyValue", quoted_empty).option("header", True)
              .option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    header = reader.csv(path).columns
    if header != SEED_COLUMNS:
        raise ValueError(f"the seed file's header is {header} instead of {SEED_COLUMNS}")
    records = (reader.schema(", ".join(f"{c} string" for c in [*SEED_COLUMNS, "record"]))
               .option("columnNameOfCorruptRecord", "record").csv(path))
    loaded = F.col("record").isNull()
    unquoted = F.regexp_replace("record", '"([^"]|"")*"', "")
    return records.select(
        *[F.when(F.col(c) == quoted_empty, "").when(loaded | F.lit(c == "symbol"), F.col(c)).alias(c) for c in SEED_COLUMNS],
        F.when(loaded, len(SEED_COLUMNS)).otherwise(F.size(F.split(unquoted, ","))).alias("n_fields"),
        loaded.alias("loaded"), "record")


def load_company_seed_file(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Write the seed table from a CSV file and the refused records next to it; return one row per record."""
    folder = folder or new_run_dir(spark, "seed")
    read_seed_records(spark, path).write.mode("overwrite").parquet(f"{folder}/companies_records")
    records = spark.read.parquet(f"{folder}/companies_records")
    records.where("loaded").select(SEED_COLUMNS).write.mode("overwrite").parquet(f"{folder}/companies")
    records.where("NOT loaded").select("symbol", "n_fields", "record").write.mode("overwrite").parquet(
        f"{folder}/companies_refused")
    return records.drop("record")


def duplicate_symbols(lines: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Symbols listed more than once per group: how many lines, how many distinct lines."""
    keys = [*(group or []), "symbol"]
    return (lines.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(F.struct(*SEED_COLUMNS)).alias("n_distinct"))
            .where(F.col("n_lines") > 1))


def load_company_seed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the seed unchanged as a typed table (plus a report of repeated symbols); return it."""
    folder = folder or new_run_dir(spark, "seed")
    seed = tables.companies(spark, root)
    seed.write.mode("overwrite").parquet(f"{folder}/companies")
    duplicate_symbols(seed).write.mode("overwrite").parquet(f"{folder}/companies_repeated_symbols")
    return spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies")


def seed_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    current = (duplicate_symbols(tables.companies(spark, root))
               .select(F.lit("companies").alias("source"),
                       F.lit(None).cast("timestamp_ntz").alias("run_at"),
                       "symbol", "n_lines", "n_distinct"))
    runs = (duplicate_symbols(tables.company_seed_runs(spark, root), ["run_at"])
            .select(F.lit("company_seed_runs").alias("source"), "run_at", "symbol",
                    "n_lines", "n_distinct"))
    return current.unionByName(runs)


# ---------------------------------------------------------------- history


def replayed_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """History from every past seed run, and the (run, symbol) pairs skipped for differing lines."""
    applied, skipped = scd2.consolidate(tables.company_seed_runs(spark, root))
    return scd2.replay_states(applied), skipped


def history_with_seed(seed_runs: DataFrame, seed: DataFrame,
                      as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Replay the past runs, then apply the current seed at `as_of` (rejected unless later)."""
    applied, skipped_runs = scd2.consolidate(seed_runs)
    history, skipped_now = apply_seed(scd2.replay_states(applied), seed, as_of)
    return history, skipped_runs.unionByName(skipped_now)


def apply_seed(history: DataFrame, seed: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The history after the seed of `as_of` (rejected unless later), and the skipped symbols."""
    current = seed.withColumn("run_at", ntz_literal(as_of))
    state, skipped_now = scd2.consolidate(current)
    started = scd2.latest_open_start(history)
    if started is not None and not as_of > started:
        raise ValueError(f"snapshot time {as_of} is not after the open versions' start {started}")
    return scd2.snapshot(history, state.drop("run_at"), as_of), skipped_now


def extend_history(stored: FactTable, seed: DataFrame, as_of: dt.datetime, seed_runs: DataFrame | None = None) -> None:
    """Carry a stored history on by one seed, so a change that only one refresh saw stays in it.

    The first refresh starts from the past `seed_runs`, if given.  One that is repeated starts from the
    history that it found the first time.  The symbols skipped for differing lines are reported next
    to the table, by time.
    """
    run = as_of.strftime("%Y%m%dT%H%M%S%f")
    before = stored.before(run)
    if before is None and seed_runs is not None:
        history, skipped = history_with_seed(seed_runs, seed, as_of)
    else:
        history, skipped = apply_seed(stored.nothing() if before is None else before, seed, as_of)
    skipped.write.mode("overwrite").parquet(f"{stored.path}_skipped/{run}")
    stored.write_base(history, key=run)


def snapshot_history(spark: SparkSession, root: str,
                     as_of: dt.datetime = DEFAULT_SNAPSHOT_AT) -> tuple[DataFrame, DataFrame]:
    """The replayed history with the current seed applied at `as_of`, and the skipped symbols."""
    return history_with_seed(tables.company_seed_runs(spark, root), tables.companies(spark, root),
                             as_of)


def replay_scd2_runs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "scd2_replay")
    history, skipped = replayed_history(spark, root)
    skipped.write.mode("overwrite").parquet(f"{folder}/skipped")
    return history


def company_snapshot_scd2(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_SNAPSHOT_AT,
                          folder: str | None = None) -> DataFrame:
    """Apply the current seed at `as_of`; the new history goes to a new location and is returned."""
    folder = folder or new_run_dir(spark, "snap_company")
    history, skipped = snapshot_history(spark, root, as_of)
    skipped.write.mode("overwrite").parquet(f"{folder}/skipped")
    snap = FactTable(spark, f"{folder}/snap_company", schemas.SNAP_COMPANY)
    snap.write_base(history, key=as_of.strftime("%Y%m%dT%H%M%S"))
    return snap.read()


def dim_company(spark: SparkSession, root: str,
                as_of: dt.datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    return scd2.dimension(snapshot_history(spark, root, as_of)[0])


def build_dim_company(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_SNAPSHOT_AT,
                      folder: str | None = None) -> DataFrame:
    """Overwrite the company dimension in full and return it."""
    folder = folder or new_run_dir(spark, "dim_company")
    dim = FactTable(spark, f"{folder}/dim_company", schemas.DIM_COMPANY)
    dim.write_base(dim_company(spark, root, as_of))
    return dim.read()


def company_change_log(spark: SparkSession, root: str) -> DataFrame:
    return scd2.change_log(snapshot_history(spark, root)[0])


def delisted_still_current(spark: SparkSession, root: str) -> DataFrame:
    listed = tables.companies(spark, root).select("symbol").distinct()
    return (dim_company(spark, root).where("is_current")
            .join(listed, "symbol", "left_anti")
            .select("symbol", "company_key", "valid_from"))


# ---------------------------------------------------------------- facts with companies


def prices_with_company_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each price fact row with the company version in force at the end of its trade date."""
    fact = models.fct_daily_prices(models.stg_stock_prices(tables.stock_prices(spark, root)))
    versions = dim_company(spark, root).select(
        F.col("symbol").alias("_v_symbol"), "company_key", "sector", "industry",
        "market_cap_tier", "valid_from", "valid_to")
    end_of_day = F.date_add("trade_date", 1).cast("timestamp_ntz")
    joined = version_in_force(
        fact.select("symbol", "trade_date", "close_price", "daily_return_pct"), versions, end_of_day)
    return joined.select("symbol", "trade_date", "close_price", "daily_return_pct", "company_key",
                         "sector", "industry", "market_cap_tier")


def symbols_without_company(spark: SparkSession, root: str) -> DataFrame:
    bars = (models.stg_stock_prices(tables.stock_prices(spark, root))
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("bars")))
    described = dim_company(spark, root).select("symbol").distinct().withColumn("_c", F.lit(True))
    j = bars.join(described, "symbol", "full_outer")
    return (j.where(F.col("bars").isNull() | F.col("_c").isNull())
            .select("symbol",
                    F.when(F.col("_c").isNull(), "prices_only").otherwise("company_only").alias("side"),
                    F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars")))


def sector_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars with a return, each with the sector that its company has now."""
    fact = models.fct_daily_prices(models.stg_stock_prices(tables.stock_prices(spark, root)))
    sectors = (dim_company(spark, root).where(F.col("is_current") & F.col("sector").isNotNull())
               .select("symbol", "sector"))
    return fact.where(F.col("daily_return_pct").isNotNull()).join(sectors, "symbol")


def sector_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return (sector_bars(spark, root).groupBy("sector", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_bars"),
                 (F.sum("daily_return_pct").cast("double") / F.count(F.lit(1))).alias("mean_return_pct"),
                 F.sum("volume").alias("total_volume")))


# ---------------------------------------------------------------- calendar


def build_dim_time(spark: SparkSession, root: str | None = None) -> DataFrame:
    return calendar.dim_time(spark)


def calendar_join_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: calendar trading days without a bar in its span, weekend bars, out-of-calendar bars.

    The calendar is a fixed number of days (a parameter, 3,650 by default), so
    it is broadcast; trading days in a span come from a running count over the
    calendar instead of a per-day range join.
    """
    cal = calendar.dim_time(spark)
    start, days = calendar.DEFAULT_START, calendar.DEFAULT_DAYS
    end = start + dt.timedelta(days=days - 1)
    cum = cal.select("date_day", "is_trading_day", "is_weekend", F.sum(
        F.col("is_trading_day").cast("int")).over(Window.orderBy("date_day")).alias("cum"))
    cum = F.broadcast(cum)
    staged = models.stg_stock_prices(tables.stock_prices(spark, root))
    in_cal = (F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") <= F.lit(end))
    per_bar = (staged.select("symbol", "trade_date")
               .join(cum, staged["trade_date"] == cum["date_day"], "left"))
    counts = per_bar.groupBy("symbol").agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last"),
        F.count_if(F.coalesce(F.col("is_trading_day"), F.lit(False))).alias("trading_bars"),
        F.count_if(F.coalesce(F.col("is_weekend"), F.lit(False))).alias("weekend_bars"),
        F.count_if(~in_cal).alias("outside_calendar_bars"))
    lo = F.greatest(F.col("first"), F.lit(start))
    hi = F.least(F.col("last"), F.lit(end))
    spans = counts.withColumn("lo", lo).withColumn("hi", hi)
    a = cum.select(F.col("date_day").alias("lo"), F.col("cum").alias("cum_lo"),
                   F.col("is_trading_day").alias("lo_trading"))
    b = cum.select(F.col("date_day").alias("hi"), F.col("cum").alias("cum_hi"))
    j = spans.join(a, "lo", "left").join(b, "hi", "left")
    trading_days = F.when(
        F.col("lo") <= F.col("hi"),
        F.col("cum_hi") - F.col("cum_lo") + F.col("lo_trading").cast("int")).otherwise(0)
    return j.select("symbol",
                    (trading_days - F.col("trading_bars")).cast("bigint").alias("missing_trading_days"),
                    "weekend_bars", "outside_calendar_bars")
