"""Declarative data checks: not_null, unique and accepted_values.

Each model is scanned once for all of its not-null checks (one aggregate of
`count_if` columns, unpivoted into rows); unique and accepted-values checks are
one aggregate and one anti join each.  A check passes when its failure count is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class ModelChecks:
    model: str
    df: DataFrame
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted: dict[str, DataFrame] = field(default_factory=dict)  # column -> one-column accepted ids


def _row(model: str, column: str, check: str, failures) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                           F.lit(check).alias("check"), F.col("failures").cast("bigint"))


def not_null_failures(m: ModelChecks) -> DataFrame:
    counts = m.df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in m.not_null])
    return counts.unpivot([], list(m.not_null), "column_name", "failures").select(
        F.lit(m.model).alias("model"), "column_name", F.lit("not_null").alias("check"),
        F.col("failures").cast("bigint"))


def unique_failures(m: ModelChecks, column: str) -> DataFrame:
    """Number of non-NULL values that occur more than once."""
    dup = (m.df.where(F.col(column).isNotNull()).groupBy(column).count()
           .where(F.col("count") > 1))
    return _row(m.model, column, "unique", dup.agg(F.count(F.lit(1)).alias("failures")))


def accepted_failures(m: ModelChecks, column: str, accepted: DataFrame) -> DataFrame:
    """Rows with a non-NULL value outside the accepted ids (NULLs are the not_null check's)."""
    ids = accepted.select(F.col(accepted.columns[0]).alias("_id")).distinct()
    bad = (m.df.select(column).where(F.col(column).isNotNull())
           .join(ids, F.col(column) == F.col("_id"), "left_anti"))
    return _row(m.model, column, "accepted_values", bad.agg(F.count(F.lit(1)).alias("failures")))


def run_checks(models: Sequence[ModelChecks]) -> DataFrame:
    parts: list[DataFrame] = []
    for m in models:
        if m.not_null:
            parts.append(not_null_failures(m))
        parts += [unique_failures(m, c) for c in m.unique]
        parts += [accepted_failures(m, c, ids) for c, ids in m.accepted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
