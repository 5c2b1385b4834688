"""Keep the latest row per key.

The raw tables repeat every key once per extract that covered it.  One row per
key survives: the greatest by an ordered list of columns, NULL lowest at every
step.  Because the list ends with every value column, ties are exact copies,
so the result does not depend on input order.

Plan: `row_number() ... = 1` becomes a WindowGroupLimit that runs a partial
top-1 before the shuffle, so duplicates are dropped map-side and only one row
per key and map task crosses the network.  The shuffle is on the full key
(entity, date), which spreads a hot entity's many dates over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


PRICE_ORDER = ("loaded_at", "extract_date", "close_price", "open_price", "high_price",
               "low_price", "volume")
READING_ORDER = ("loaded_at", "extract_date", "value")


def stage_stock_prices(raw: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Latest loaded bar per (symbol, date); `date` becomes `trade_date`, `extract_date` goes."""
    order = [c for c in PRICE_ORDER if c in raw.columns]
    return (latest_per_key(raw, [*group, "symbol", "date"], order)
            .select(*group, "symbol", F.col("date").alias("trade_date"), "open_price", "high_price",
                    "low_price", "close_price", "volume", "loaded_at"))


def stage_econ_indicators(raw: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Latest loaded reading per (series_id, date), renamed to the staging names."""
    order = [c for c in READING_ORDER if c in raw.columns]
    return (latest_per_key(raw, [*group, "series_id", "date"], order)
            .select(*group, "series_id", F.col("date").alias("observation_date"),
                    F.col("value").alias("observation_value"), "loaded_at"))
