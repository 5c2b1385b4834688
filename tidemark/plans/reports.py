"""Reports over the raw and staged tables.

Aggregations that would group a possibly hot entity (one symbol may hold a large
share of the raw rows) are built in levels: the first levels group on keys that
include the date, so the hot entity's rows spread over many tasks, and only the
last level groups by entity, over one row per (entity, date) with a map-side
partial aggregate in front of its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.dates import month_start
from tidemark.operators.joins import universe_filter
from tidemark.operators.series import latest_n
from tidemark.plans import models
from tidemark.sources import tables

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def _staged_prices(spark: SparkSession, root: str) -> DataFrame:
    return models.stg_stock_prices(tables.stock_prices(spark, root))


def _staged_readings(spark: SparkSession, root: str) -> DataFrame:
    return models.stg_econ_indicators(tables.econ_indicators(spark, root))


# ---------------------------------------------------------------- repeats and revisions


def duplicate_load_summary(spark: SparkSession, root: str) -> DataFrame:
    # one shuffle on the bar serves the three finer groupings
    raw = tables.stock_prices(spark, root).repartition("symbol", "date")
    rows = raw.groupBy(*schemas.columns(schemas.STOCK_PRICES)).agg(F.count(F.lit(1)).alias("copies"))
    tuples = rows.groupBy("symbol", "date", *BAR_VALUES).agg(
        F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("distinct_rows"))
    keys = tuples.groupBy("symbol", "date").agg(
        F.sum("raw").alias("raw"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("n_tuples"))
    return keys.groupBy("symbol").agg(
        F.sum("raw").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("staged_keys"),
        F.sum(F.col("raw") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("n_tuples") > 1).alias("conflicting_keys"))


def revised_bars(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.stock_prices(spark, root).repartition("symbol", "date")
    tuples = raw.groupBy("symbol", "date", *BAR_VALUES).agg(
        F.min("extract_date").alias("first_extract"), F.max("extract_date").alias("last_extract"))
    return (tuples.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("close_price").alias("min_close"), F.max("close_price").alias("max_close"),
        F.min("first_extract").alias("first_extract"), F.max("last_extract").alias("last_extract"))
        .where(F.col("n_versions") > 1))


def revised_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations with more than one reported value, and the value staging keeps.

    The kept value is the greatest (loaded_at, extract_date, value), NULL lowest,
    exactly as staging orders rows, so no join back to the staged table is needed.
    """
    raw = tables.econ_indicators(spark, root).repartition("series_id", "date")
    per_value = raw.groupBy("series_id", "date", "value").agg(
        F.min("extract_date").alias("first_extract"), F.max("extract_date").alias("last_extract"),
        F.max(F.struct("loaded_at", "extract_date")).alias("latest"))
    return (per_value.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("first_extract").alias("first_extract"), F.max("last_extract").alias("last_extract"),
        F.max(F.struct(F.col("latest")["loaded_at"], F.col("latest")["extract_date"], "value"))
        ["value"].alias("latest_value"))
        .where(F.col("n_versions") > 1))


# ---------------------------------------------------------------- sanity and gaps


def price_bar_sanity(spark: SparkSession, root: str) -> DataFrame:
    o, h, lo, c, v = (F.col(x) for x in BAR_VALUES)
    prices = [o, h, lo, c]
    codes = [
        F.when(o.isNull() | h.isNull() | lo.isNull() | c.isNull(), "null_price"),
        F.when(F.greatest(*[F.when(p <= 0, True) for p in prices]), "non_positive_price"),
        F.when(h < lo, "high_below_low"),
        F.when((o < lo) | (o > h), "open_outside_range"),
        F.when((c < lo) | (c > h), "close_outside_range"),
        F.when(v.isNull(), "null_volume"),
        F.when(v < 0, "negative_volume"),
    ]
    return (_staged_prices(spark, root)
            .select("symbol", "trade_date", F.array_sort(F.array_compact(F.array(*codes))).alias("problems"))
            .where(F.size("problems") > 0))


def _entity_dates(spark: SparkSession, root: str) -> DataFrame:
    prices = _staged_prices(spark, root).select(
        F.lit("stocks").alias("feed"), F.col("symbol").alias("entity"), F.col("trade_date").alias("d"))
    readings = _staged_readings(spark, root).select(
        F.lit("econ").alias("feed"), F.col("series_id").alias("entity"),
        F.col("observation_date").alias("d"))
    return prices.unionByName(readings)


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("feed", "entity").orderBy("d")
    gaps = _entity_dates(spark, root).withColumn("gap", F.datediff("d", F.lag("d").over(w)))
    return gaps.groupBy("feed", "entity").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("d").alias("first_date"),
        F.max("d").alias("last_date"), F.max("gap").cast("int").alias("max_gap_days"))


# ---------------------------------------------------------------- rollups


def monthly_price_bars(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged_prices(spark, root).withColumn("month", month_start(F.col("trade_date")))
    return staged.groupBy("symbol", "month").agg(
        F.min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))


def indicator_monthly_mean(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged_readings(spark, root).withColumn("month", month_start(F.col("observation_date")))
    v = F.col("observation_value")
    return staged.groupBy("series_id", "month").agg(
        F.count(v).alias("n"), (F.sum(v).cast("double") / F.nullif(F.count(v), F.lit(0))).alias("mean_value"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))


# ---------------------------------------------------------------- raw-table bookkeeping


def _raw_entities(spark: SparkSession, root: str) -> DataFrame:
    prices = tables.stock_prices(spark, root).select(
        F.lit("stocks").alias("feed"), F.col("symbol").alias("entity"), "date", "loaded_at",
        "extract_date")
    readings = tables.econ_indicators(spark, root).select(
        F.lit("econ").alias("feed"), F.col("series_id").alias("entity"), "date", "loaded_at",
        "extract_date")
    return prices.unionByName(readings)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _raw_entities(spark, root).groupBy("feed", "extract_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("entity").alias("entities"))


def entity_freshness(spark: SparkSession, root: str) -> DataFrame:
    return _raw_entities(spark, root).groupBy("feed", "entity").agg(
        F.max("extract_date").alias("last_extract"), F.max("loaded_at").alias("last_loaded_at"),
        F.max("date").alias("last_date"), F.count_distinct("extract_date").alias("extracts"))


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    loaded = (_raw_entities(spark, root).groupBy("feed", F.col("entity").alias("entity_id"))
              .agg(F.count(F.lit(1)).alias("raw_rows")))
    configured = (tables.tracked_universe(spark, root).select("feed", "entity_id").distinct()
                  .withColumn("_configured", F.lit(True)))
    # a full outer join cannot broadcast either side; adaptive execution sizes the shuffle
    j = loaded.join(configured, ["feed", "entity_id"], "full_outer")
    return (j.where(F.col("raw_rows").isNull() | F.col("_configured").isNull())
            .select("feed", "entity_id",
                    F.when(F.col("raw_rows").isNull(), "configured_only").otherwise("loaded_only")
                    .alias("side"),
                    F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows")))


def universe_filter_prices(spark: SparkSession, root: str) -> DataFrame:
    return universe_filter(_staged_prices(spark, root), tables.tracked_universe(spark, root),
                           "stocks", "symbol")


def universe_filter_indicators(spark: SparkSession, root: str) -> DataFrame:
    return universe_filter(_staged_readings(spark, root), tables.tracked_universe(spark, root),
                           "econ", "series_id")


def latest_n_bars_per_symbol(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return latest_n(_staged_prices(spark, root), "symbol", "trade_date", n)


def latest_n_per_series(spark: SparkSession, root: str, n: int = 365) -> DataFrame:
    return latest_n(_staged_readings(spark, root), "series_id", "observation_date", n)


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_bars_per_extract(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (symbol, date) per extract; mergeable partial sketches."""
    return (tables.stock_prices(spark, root).groupBy("extract_date")
            .agg(F.approx_count_distinct(F.struct("symbol", "date"), rsd).cast("double")
                 .alias("est_keys")))


def approx_close_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    close = F.col("close_price")
    q = F.percentile_approx(close, [0.5, 0.9], accuracy)
    return (_staged_prices(spark, root).where(close.isNotNull()).groupBy("symbol")
            .agg(F.count(close).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90")))


def approx_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    r = F.col("daily_return_pct")
    fact = models.fct_daily_prices(_staged_prices(spark, root))
    q = F.percentile_approx(r, [0.01, 0.05], accuracy)
    return (fact.where(r.isNotNull()).groupBy("symbol")
            .agg(F.count(r).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p05")))
