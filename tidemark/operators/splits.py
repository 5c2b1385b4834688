"""Share splits: bring prices that were reported on different share bases onto one.

A symbol has few splits, so they travel as one short list per symbol.  A row picks from its
symbol's list those between two of its own dates, and no row is multiplied by the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import PRICE_ORDER, latest_per_key


def split_lists(splits: DataFrame) -> DataFrame:
    """One row per symbol with its splits.  Exact copies count once, impossible share counts never."""
    return (splits.where("new_shares > 0 AND old_shares > 0")
            .groupBy("symbol").agg(F.sort_array(F.collect_set(F.struct("ex_date", "new_shares", "old_shares"))).alias("splits")))


def shares(splits: Column, side: str, after: Column, until: Column) -> Column:
    """The product of one side's share counts over the splits after one date and up to another; 1 if none."""
    applied = F.filter(splits, lambda s: (s["ex_date"] > after) & (s["ex_date"] <= until))
    return F.coalesce(F.aggregate(applied, F.lit(1.0), lambda n, s: n * s[side]), F.lit(1.0))


def adjust_for_splits(raw: DataFrame, splits: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged bars on the share basis of `as_of`: prices divided by the factor, volume multiplied by it.

    A row already reflects the splits up to its extract.  An undated extract counts as made on the
    newest date that its load holds for the symbol.
    """
    undated = (raw.groupBy("symbol", "loaded_at")
               .agg(F.max("date").alias("load_day"), F.bool_or(F.isnull("extract_date")).alias("undated"))
               .where("undated").drop("undated"))
    bars = (latest_per_key(raw, ["symbol", "date"], PRICE_ORDER)
            .join(undated, ["symbol", "loaded_at"], "left").join(split_lists(splits), "symbol", "left"))
    reflected = F.greatest("date", F.coalesce("extract_date", "load_day"))
    factor = (shares(F.col("splits"), "new_shares", reflected, F.lit(as_of))
              / shares(F.col("splits"), "old_shares", reflected, F.lit(as_of)))
    prices = ["open_price", "high_price", "low_price", "close_price"]
    return bars.withColumn("split_factor", factor).select(
        "symbol", F.col("date").alias("trade_date"), "split_factor",
        *[(F.col(c).cast("double") / F.col("split_factor")).alias(c) for c in prices],
        (F.col("volume") * F.col("split_factor")).alias("volume"))
