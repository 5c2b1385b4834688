"""Type-2 company history.

A seed *state* is the set of seed lines read at one instant.  Identical lines
count once; a symbol listed with differing lines is skipped at that step.  For
every other symbol a new version opens when it has no open version or when a
tracked column differs (NULL equal to NULL, blanks and case significant); the
old version is closed at the same instant.  Absent symbols keep their open
version (deletes are not tracked).

Two ways to apply states, which give the same history:

* `replay_states` applies a whole sequence of states set-based: per symbol, a
  version starts at every state whose tracked tuple differs from the symbol's
  previous *applied* state, and ends where the next version starts.  One window
  partitioned by symbol, bounded by the number of runs, replaces a driver loop
  of one join per run.
* `snapshot` applies one state to an existing history: a full outer join of the
  open versions with the state, then a union with the closed versions, which
  never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key
from tidemark.functions.times import ntz_literal
from tidemark.schemas import TRACKED_COMPANY_COLUMNS as TRACKED

HISTORY_COLUMNS = ["symbol", *TRACKED, "valid_from", "valid_to"]


def _tuple():
    return F.struct(*[F.col(c) for c in TRACKED])


def consolidate(states: DataFrame, at: str = "run_at") -> tuple[DataFrame, DataFrame]:
    """Split seed lines into one line per (state, symbol) and the (state, symbol) pairs skipped.

    Returns (applied, skipped): applied has `at`, symbol and the tracked columns;
    skipped lists `at`, symbol and the number of differing lines.
    """
    g = (states.groupBy(at, "symbol")
         .agg(F.min(_tuple()).alias("lo"), F.max(_tuple()).alias("hi"),
              F.count(F.lit(1)).alias("n_lines")))
    same = F.col("lo").eqNullSafe(F.col("hi"))
    applied = g.where(same).select(at, "symbol", *[F.col("lo")[c].alias(c) for c in TRACKED])
    skipped = g.where(~same).select(at, "symbol", "n_lines")
    return applied, skipped


def replay_states(applied: DataFrame, at: str = "run_at") -> DataFrame:
    """History built by applying every consolidated state in ascending `at` order."""
    w = Window.partitionBy("symbol").orderBy(at)
    changes = (applied.withColumn("_prev", F.lag(_tuple()).over(w))
               .where(F.col("_prev").isNull() | ~_tuple().eqNullSafe(F.col("_prev"))))
    return changes.select(
        "symbol", *TRACKED, F.col(at).alias("valid_from"),
        F.lead(at).over(w).alias("valid_to"))


def snapshot(history: DataFrame, state: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply one consolidated state (symbol + tracked columns) at `as_of` to a history."""
    t = ntz_literal(as_of)
    closed = history.where(F.col("valid_to").isNotNull()).select(HISTORY_COLUMNS)
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.select("symbol", F.struct(*TRACKED).alias("o"), "valid_from")
    s = state.select("symbol", F.struct(*TRACKED).alias("s"))
    j = o.join(s, "symbol", "full_outer")
    changed = F.col("s").isNotNull() & (F.col("o").isNull() | ~F.col("o").eqNullSafe(F.col("s")))
    kept_or_closed = j.where(F.col("o").isNotNull()).select(
        "symbol", *[F.col("o")[c].alias(c) for c in TRACKED], "valid_from",
        F.when(changed, t).cast("timestamp_ntz").alias("valid_to"))
    opened = j.where(changed).select(
        "symbol", *[F.col("s")[c].alias(c) for c in TRACKED], t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.unionByName(kept_or_closed).unionByName(opened)


def latest_open_start(history: DataFrame):
    """Greatest valid_from among open versions (None for an empty history)."""
    return (history.where(F.col("valid_to").isNull())
            .agg(F.max("valid_from").alias("m")).first()["m"])


def dimension(history: DataFrame) -> DataFrame:
    """Every version with its surrogate key and current flag."""
    return history.select(
        surrogate_key(F.col("symbol"), F.col("valid_from")).alias("company_key"),
        *HISTORY_COLUMNS, F.col("valid_to").isNull().alias("is_current"))


def change_log(history: DataFrame) -> DataFrame:
    """One row per tracked column that differs between consecutive versions of a symbol."""
    w = Window.partitionBy("symbol").orderBy("valid_from")
    prev = history.select("symbol", "valid_from", *TRACKED,
                          *[F.lag(c).over(w).alias(f"_old_{c}") for c in TRACKED],
                          F.lag("valid_from").over(w).alias("_prev_from"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"),
                               F.col(c).alias("new_value")) for c in TRACKED])
    return (prev.where(F.col("_prev_from").isNotNull())
            .select("symbol", F.col("valid_from").alias("changed_at"), F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
