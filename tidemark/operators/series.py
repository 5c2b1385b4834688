"""Per-entity time-series metrics over staged rows.

All metrics of one fact share a single window specification
`partitionBy(entity).orderBy(date)`, so Spark plans one exchange on the entity
and one sort, and evaluates every metric in the same Window operator.  Rows are
counted, not days: "previous" and "preceding" follow row order however far apart
the dates are.  After staging an entity holds at most one row per date, so a
partition's size is bounded by the calendar rather than by how often the feed
repeats itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import pct_change, round_half_away

D13 = T.DecimalType(13, 4)
D12 = T.DecimalType(12, 4)


def price_metrics(staged: DataFrame, short: int = 5, long: int = 20,
                  group: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Daily change and return, change from the previous bar, short and long moving averages.

    `group` adds leading partition columns (kept in the output), e.g. a run id
    when several versions of the same history are computed side by side.  `carry` keeps
    more columns of the rows as they are.
    """
    w = Window.partitionBy(*group, "symbol").orderBy("trade_date")
    close, open_ = F.col("close_price"), F.col("open_price")
    return staged.select(
        *group, "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume",
        (close - open_).cast(D13).alias("daily_change"),
        pct_change(close, open_, T.DecimalType(22, 4)).alias("daily_return_pct"),
        (close - F.lag(close).over(w)).cast(D13).alias("price_change_from_prev"),
        round_half_away(F.avg(close).over(w.rowsBetween(-(short - 1), 0)), 4, D12)
        .alias(f"moving_avg_{short}d"),
        round_half_away(F.avg(close).over(w.rowsBetween(-(long - 1), 0)), 4, D12)
        .alias(f"moving_avg_{long}d"), *carry,
    )


def reading_metrics(staged: DataFrame, group: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Previous reading of the series (however old), the change from it and its percentage.

    `group` and `carry` keep more columns, as in `price_metrics`.
    """
    w = Window.partitionBy(*group, "series_id").orderBy("observation_date")
    value = F.col("observation_value")
    with_prev = staged.select(*group, "series_id", "observation_date", "observation_value",
                              F.lag(value).over(w).alias("prev_value"), *carry)
    prev = F.col("prev_value")
    return with_prev.select(
        *group, "series_id", "observation_date", "observation_value", "prev_value",
        (value - prev).cast(T.DecimalType(19, 4)).alias("change_from_prev"),
        pct_change(value, prev, T.DecimalType(28, 4)).alias("pct_change_from_prev"), *carry,
    )


def latest_n(df: DataFrame, key: str, date_col: str, n: int) -> DataFrame:
    """The n newest rows per key with rank 1 for the newest (dates are unique per key)."""
    w = Window.partitionBy(key).orderBy(F.col(date_col).desc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
