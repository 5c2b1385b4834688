"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of `edges` (a, b).

    Alternates two steps: each node ties its larger neighbours, then its smaller
    ones, to the smallest neighbour it knows.  The edges end as one star for each
    component, after about as many turns as the logarithm of the longest path.  Edges
    with a null end or from a node to itself don't count.
    """
    def tied(df: DataFrame) -> DataFrame:
        return df.where("hi > lo").distinct()

    stars = stored(tied(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .where(edges["a"].isNotNull() & edges["b"].isNotNull())), "component-edges")
    mark = None
    while True:
        size = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if size == mark or size[0] == 0:
            break
        mark = size
        around = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            stars.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = tied(around.where("other > node").join(least, "node")
                      .select(F.col("other").alias("hi"), F.col("least").alias("lo")))
        below = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = (larger.join(below, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                   .union(below.select("hi", F.col("least").alias("lo"))))
        stars = stored(tied(smaller), "component-edges")
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        stars.select("lo", "lo").distinct())
