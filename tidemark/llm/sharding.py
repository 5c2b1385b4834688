"""Shards by jump consistent hashing.

A key walks through the shards by random jumps: from shard b it jumps to
floor((b + 1) / u), where u in (0, 1] is a hash of the key and b, and it stays on
the last shard below the shard count.  There is no ring table, every shard gets
the same share of keys, and adding a shard moves only the keys that land on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Jumps tried before the rare keys that need more get one step per shard.
#: A key makes about ln(shards) jumps.
USUAL_JUMPS = 64
#: Rows numbered together by one sort; a shard has as many cells as it needs.
ROWS_PER_CELL = 20_000
LEAST_CELLS = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a key.  A null key is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(2**31))
        return F.floor((at + 1) / draw)

    def walk(start: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start,
                           lambda at, _: F.when(jump(at) < shards, jump(at)).otherwise(at))

    start = F.lit(0).cast("bigint")
    if shards == 1:
        return start.cast("int")
    if shards <= USUAL_JUMPS:
        return walk(start, shards - 1).cast("int")
    usual = walk(start, USUAL_JUMPS)
    return F.when(jump(usual) < shards, walk(usual, shards)).otherwise(usual).cast("int")


def with_slots(rows: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Add `slot`: each shard's rows numbered from 0 without gaps, in a repeatable order.

    A shard may hold a large part of all rows, so no task sorts a whole shard.
    Rows are dealt by hash into cells, numbered inside their cell, and
    moved up by the number of rows in the cells before it.  Rows that are equal
    in every `order` column share a cell and take its numbers in any order.
    """
    shards = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(shard).alias("s")).first()
    cells = max(LEAST_CELLS, -(-shards["n"] // (max(1, shards["s"]) * ROWS_PER_CELL)))
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = (Window.partitionBy(shard).orderBy("_cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy(shard, "_cell").count()
              .select(shard, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(*order))
    return (dealt.withColumn("_place", place - 1).join(starts, [shard, "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_place"))
            .drop("_cell", "_place", "_start"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: its size, checksum, shard, place in the shard and shard after growth.

    `doc_id` and the shard count alone decide the shard.  `size` is the text's
    UTF-8 length plus one; a null text counts as empty.  `grown_shard` is the
    shard once one more is added: either the same or the new one.  Repeated rows
    keep a row each.  Other columns of `docs` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       jump_shard(F.col("doc_id"), shards).alias("shard"),
                       jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    slots = with_slots(rows, "shard", ["doc_id", "size", "text_crc32"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents(spark, root: str) -> DataFrame:
    """All documents in 16 shards."""
    return assign_shards(read_table(spark, root, "documents"), 16)
