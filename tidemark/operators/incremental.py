"""Incremental maintenance of the fact tables.

Scheduled rule (one run): the *mark* is the greatest date in the whole existing
table, one value for every entity.  The run reads staged rows dated within a
lookback before the mark, computes the metrics over that context alone and
appends the rows dated after the mark.  The mark is collected as a literal
before anything is written, so it reaches the parquet scan as a pushed filter
and the run's own write cannot move it.

Repair rule: recompute the metrics wherever a new or revised row reaches, and keep the
rows that are new or differ from the table.  This carries late rows, revisions and new entities'
history, and corrects averages that a scheduled run's lookback cut short, so the
table then equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_run_rows(raw: DataFrame, cut: dt.date, undated: bool = True) -> DataFrame:
    """The raw rows a run at `cut` saw: extract_date <= cut and, with `undated`, those without one.

    Undated rows may be newer than the cut, and one of them is enough to move the mark to its date.
    """
    seen = F.col("extract_date") <= F.lit(cut)
    return raw.where(seen | F.col("extract_date").isNull() if undated else seen)


def high_water_mark(target: DataFrame, date_col: str):
    """Greatest date of the whole table, collected as a Python date (None when empty)."""
    return target.agg(F.max(date_col).alias("m")).first()["m"]


def lookback(staged: DataFrame, date_col: str, mark: dt.date, days: int) -> DataFrame:
    """Staged rows dated on or after mark - days; applied before any metric."""
    return staged.where(F.col(date_col) >= F.lit(mark - dt.timedelta(days=days)))


def scheduled_delta(staged: DataFrame, date_col: str, mark: dt.date, days: int,
                    metrics: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows past the mark with metrics computed over the lookback context only."""
    return metrics(lookback(staged, date_col, mark, days)).where(F.col(date_col) > F.lit(mark))


def per_entity_delta(staged: DataFrame, target: DataFrame, entity: str, date_col: str, days: int,
                     metrics: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows past each entity's own mark, with metrics over that entity's lookback context.

    Marks are one row per entity (bounded by the number of entities) and are
    broadcast after a size check.  An entity without rows in the table has no mark:
    its whole staged history is new.  Trailing entities keep their own place
    instead of being cut off by the fastest one.
    """
    marks = target.groupBy(entity).agg(F.max(date_col).alias("_mark"))
    no_mark = F.col("_mark").isNull()
    context = (staged.join(marks, entity, "left")
               .where(no_mark | (F.col(date_col) >= F.date_sub(F.col("_mark"), days)))
               .drop("_mark"))
    return (metrics(context).join(marks, entity, "left")
            .where(no_mark | (F.col(date_col) > F.col("_mark"))).drop("_mark"))


def repair_delta(staged: DataFrame, target: DataFrame, keys: Sequence[str],
                 metrics: Callable[..., DataFrame], inputs: Sequence[str], reach: int,
                 unsure_from: dt.date | None = None) -> DataFrame:
    """Fact rows to upsert so that the table equals a full rebuild over `staged`.

    A new or revised row changes its own metrics and those of the next `reach` rows of its entity, so
    metrics are computed for these ranges alone, each with as many rows before it as it needs.  Unchanged
    inputs don't prove a row right that a scheduled run appended, as the run may have seen too short a
    history: rows dated `unsure_from` or later count as changed.  Only rows that differ are returned.
    """
    values = [c for c in target.columns if c not in keys]
    old = target.select(*keys, F.struct(*values).alias("_old"))
    changed = F.col("_old").isNull()
    for c in inputs:
        changed = changed | ~F.col(c).eqNullSafe(F.col("_old")[c])
    if unsure_from is not None:
        changed = changed | (F.col(keys[1]) >= F.lit(unsure_from))
    in_order = Window.partitionBy(keys[0]).orderBy(keys[1])
    ranges = (staged.join(old, list(keys), "left")
              .withColumn("_affected", F.max(changed).over(in_order.rowsBetween(-reach, 0)))
              .withColumn("_needed", F.max("_affected").over(in_order.rowsBetween(0, reach))).where("_needed"))
    return (metrics(ranges, carry=["_affected", "_old"])
            .where(F.col("_affected") & (F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old"))))
            .drop("_affected", "_old"))


# ------------------------------------------------------------- replay of scheduled runs


def run_marks(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per extract date: the first run that adds rows and sees that extract.

    A scheduled run follows each distinct extract date and sees the rows extracted up to
    it (and those without an extract date).  Its table's mark is the greatest date seen so
    far.  A run that doesn't move the mark adds nothing, so only the others get a `run`
    number, and an extract belongs to the next of them.  `adds` marks the extract at which
    a numbered run takes place; `prev_mark` is the mark that run starts from (NULL for the
    first, which builds the table in full).
    """
    per_extract = raw.groupBy("extract_date").agg(F.max(date_col).alias("_m"))
    # NULL extract dates sort first, so their rows count towards every run's mark.
    seen = Window.orderBy(F.col("extract_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    in_order = Window.orderBy("run_extract")
    runs = (per_extract.withColumn("mark", F.max("_m").over(seen))
            .where(F.col("extract_date").isNotNull())
            .select(F.col("extract_date").alias("run_extract"), "mark",
                    F.lag("mark").over(Window.orderBy("extract_date")).alias("prev_mark")))
    adds = F.col("prev_mark").isNull() | (F.col("mark") > F.col("prev_mark"))
    before = F.count_if("adds").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("adds", adds)
            .withColumn("run", (F.coalesce(before, F.lit(0)) + 1).cast("int")))


#: Raw rows that one task of a replay stages.
TASK_ROWS = 250_000


def replay_scheduled(raw: DataFrame, runs: DataFrame, date_col: str, days: int,
                     stage: Callable[[DataFrame], DataFrame], staged_date_col: str,
                     metrics_by_run: Callable[[DataFrame], DataFrame], entity: str | None = None) -> DataFrame:
    """Every scheduled run's delta, computed in one job.

    A raw row (date t, extract e) belongs to run k when e <= d_k (or e is NULL)
    and, for k > 1, t >= prev_mark_k - days.  Both bounds are monotone in k, so
    a row's runs are a contiguous range found with two small lookups, and the
    row is exploded only over the runs whose lookback window it falls in.  Each
    run then stages and computes metrics over its own rows (windows partitioned
    by run and entity) and keeps the rows dated after its starting mark.

    Staging sorts the rows of all runs.  With `entity`, raw rows are first dealt out by entity and date, into
    more tasks the more rows there are, so what a task sorts doesn't grow with the table.
    """
    r = runs.where("adds").select("run", "prev_mark")
    first_of_extract = runs.select(F.col("run_extract").alias("extract_date"), F.col("run").alias("_k_lo"))
    # Last run whose lookback still reaches date t: prev_mark is nondecreasing in the
    # run number, so it is 1 + the number of later runs with prev_mark <= t + days,
    # a running count over the (small) union of run marks and distinct dates.
    probes = raw.select(date_col).distinct().select(
        date_col, F.date_add(F.col(date_col), days).alias("_x"), F.lit(1).alias("_is_date"))
    marks = r.where(F.col("run") > 1).select(
        F.lit(None).cast("date").alias(date_col), F.col("prev_mark").alias("_x"),
        F.lit(0).alias("_is_date"))
    upto = Window.orderBy("_x", "_is_date").rowsBetween(Window.unboundedPreceding, 0)
    reach = (marks.unionByName(probes)
             .withColumn("_k_hi", 1 + F.sum(1 - F.col("_is_date")).over(upto))
             .where(F.col("_is_date") == 1).select(date_col, F.col("_k_hi").cast("int")))
    # Both lookups hold one row per run or per distinct date (bounded by the calendar),
    # so they are broadcast and the raw rows aren't shuffled by date.
    dealt = raw.repartition(1 + raw.count() // TASK_ROWS, entity, date_col) if entity else raw
    tagged = (dealt.join(F.broadcast(first_of_extract), "extract_date", "left")
              .withColumn("_k_lo", F.coalesce("_k_lo", F.lit(1)))
              .join(F.broadcast(reach), date_col, "left"))
    later = F.sequence(F.greatest(F.col("_k_lo"), F.lit(2)), F.col("_k_hi"))
    runs_of_row = F.when(
        F.col("_k_hi").isNotNull() & (F.col("_k_hi") >= F.greatest(F.col("_k_lo"), F.lit(2))),
        later).otherwise(F.array().cast("array<int>"))
    all_runs = F.when(F.col("_k_lo") == 1, F.concat(F.array(F.lit(1)), runs_of_row)).otherwise(runs_of_row)
    exploded = tagged.select(F.explode(all_runs).alias("run"), *raw.columns)
    staged = stage(exploded)
    out = metrics_by_run(staged).join(r, "run")
    return out.where(F.col("prev_mark").isNull() | (F.col(staged_date_col) > F.col("prev_mark"))) \
        .drop("prev_mark")
