"""A keyed table kept current by micro-batches.

Rows are hash-bucketed by an entity column and stored partitioned by bucket.  An
upsert reads only the buckets that a batch touches, merges, and commits their new
content as one patch next to the old files.  A batch that stops before its commit leaves the
table as it was.  Merges are idempotent, so replaying a batch gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.fact_store import FactTable


class KeyedTable(FactTable):
    """A stored table whose partitions are hash buckets of `entity` instead of years.

    A large bucket is written by several tasks, so one hot entity doesn't hold up a batch.
    """

    part = "bucket"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, entity: str,
                 buckets: int = 64):
        super().__init__(spark, path, schema, entity)
        self.buckets = buckets

    def period_of(self, entity: Column) -> Column:
        """The bucket of an entity."""
        return F.pmod(F.xxhash64(entity), F.lit(self.buckets)).cast("int")

    def buckets_of(self, batch: DataFrame) -> list[int]:
        """The buckets that a batch touches: at most `buckets` small integers."""
        return [r[0] for r in batch.select(self.period_of(F.col(self.date_col))).distinct().collect()]

    def replace(self, rows: DataFrame, key: str) -> None:
        """Replace exactly the buckets present in `rows`."""
        if self.exists():
            self.patch(rows, key)
        else:
            self.write_base(rows, key)

    def upsert(self, batch: DataFrame, merge: Callable[[DataFrame], DataFrame], key: str) -> list[int]:
        """Merge a batch into its buckets with `merge(stored and new rows)`; returns the buckets."""
        touched = self.buckets_of(batch)
        if touched:
            new = batch.select([f.name for f in self.schema.fields])
            self.replace(merge(self.read(touched).unionByName(new)), key)
        return touched
