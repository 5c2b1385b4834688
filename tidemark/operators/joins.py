"""Join helpers: universe filters, keyed upserts, as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

def configured_ids(universe: DataFrame, feed: str) -> DataFrame:
    """Distinct configured entity ids of one feed, compared exactly."""
    return universe.where(F.col("feed") == feed).select("entity_id").distinct()


def universe_filter(df: DataFrame, universe: DataFrame, feed: str, key: str) -> DataFrame:
    """Rows whose key equals a configured id of the feed, each row kept once (a semi join)."""
    ids = configured_ids(universe, feed)
    return df.join(ids, df[key] == ids["entity_id"], "left_semi")


def keyed_upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delta rows replace target rows with the same key; other target rows stay."""
    return target.join(delta.select(*keys), list(keys), "left_anti").unionByName(delta)


def version_in_force(facts: DataFrame, versions: DataFrame, at) -> DataFrame:
    """Left join each fact to the version of its symbol valid at instant `at` (a Column of facts).

    valid_from < at <= valid_to (open end when NULL).  Versions of a symbol do not
    overlap, so at most one matches.  The equi-key is the symbol; the range test
    is a join condition evaluated per candidate version.
    """
    f = facts.withColumn("_at", at)
    cond = ((f["symbol"] == versions["_v_symbol"]) & (versions["valid_from"] < f["_at"])
            & (versions["valid_to"].isNull() | (versions["valid_to"] >= f["_at"])))
    return f.join(versions, cond, "left").drop("_at", "_v_symbol")



def asof_latest(probes: DataFrame, facts: DataFrame, key: str, probe_at: str, fact_at: str,
                value_cols: Sequence[str]) -> DataFrame:
    """Each probe row with the latest fact of its key dated at or before `probe_at`.

    An as-of join without pairs: facts and probes are unioned, ordered per key by
    date (a fact sorts before a probe on the same date), and a running
    `last(..., ignorenulls=True)` carries the latest fact forward to every probe.
    One shuffle by key; rows per key stay bounded by the key's own history.
    Adds `asof_date` and `asof_<col>` (NULL when no fact precedes the probe).
    """
    types = {f.name: f.dataType for f in facts.schema.fields}
    fact_t = T.StructType([T.StructField("date", types[fact_at])]
                          + [T.StructField(c, types[c]) for c in value_cols])
    probe_t = T.StructType(list(probes.schema.fields))
    f = facts.select(F.col(key).alias("_k"), F.col(fact_at).alias("_t"), F.lit(0).alias("_o"),
                     F.struct(F.col(fact_at).alias("date"), *[F.col(c) for c in value_cols])
                     .alias("_fact"),
                     F.lit(None).cast(probe_t).alias("_probe"))
    p = probes.select(F.col(key).alias("_k"), F.col(probe_at).alias("_t"), F.lit(1).alias("_o"),
                      F.lit(None).cast(fact_t).alias("_fact"),
                      F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"))
    w = (Window.partitionBy("_k").orderBy("_t", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (f.unionByName(p).withColumn("_last", F.last("_fact", ignorenulls=True).over(w))
               .where(F.col("_o") == 1))
    return carried.select(*[F.col("_probe")[c].alias(c) for c in probes.columns],
                          F.col("_last")["date"].alias("asof_date"),
                          *[F.col("_last")[c].alias(f"asof_{c}") for c in value_cols])
