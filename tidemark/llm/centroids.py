"""Exact k-means in which a round looks only at the vectors that may have changed their centroid.

A vector stays with its centroid while the gap between its second nearest and its nearest centroid is
larger than what centroids have moved since.  Each cluster adds up that movement as its drift.  A vector
enters its cluster's heap with its gap plus the drift so far, so an entry never has to be updated: it has
expired as soon as the drift reaches it.

The heaps are tables.  Each round writes the vectors that it placed, sorted by cluster and entry, and
reads only the entries between the last drift and the new one.  They are neighbours in every file, so
Parquet's statistics skip the others.  Popped entries are measured against all centroids and enter the
heaps anew.  The old entries lie below the drift from then on, so nothing has to be removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import freed, stored, written
from tidemark.llm.vectors import checked, usable, whole_numbers
from tidemark.sources.tables import read_table

#: Part of the distances by which a gap is shortened, so that rounding can't hide an expired entry.
ROUNDING = 1e-9
HEAP = "vec_id long, point array<long>, was int, cluster int, entry double"
RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the smaller number at a tie, and its gap to the second nearest."""
    exact = np.float64(np.abs(points).max(initial=0)) * np.abs(centroids).max() * points.shape[1] < 2**51
    number = np.float64 if exact else np.int64  # floats are exact up to 2**53, and much faster
    p, c = points.astype(number), centroids.astype(number)
    squares = (p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)
    nearest = squares.argmin(1)
    if len(centroids) == 1:
        return nearest, np.full(len(points), np.inf)
    two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
    return nearest, two[:, 1] - two[:, 0] - ROUNDING * (two[:, 0] + two[:, 1])


def _placed(point: Column, centroids: np.ndarray, drift: np.ndarray) -> Column:
    """struct(cluster, entry): the nearest centroid, and the drift at which that may have changed."""
    @F.arrow_udf("struct<cluster:int,entry:double>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in freed(batches):
            points = checked(batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1]))
            cluster, gap = nearest_centroids(points, centroids)
            # an entry always lies above the drift it was made at, or it would count as popped
            entry = np.maximum(drift[cluster] + gap, np.nextafter(drift[cluster], np.inf))
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(entry)], names=["cluster", "entry"])

    return place(point)


def _push(points: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> str:
    """Place points and store them as heap entries; `was` is the cluster they come from."""
    placed = points.withColumn("to", _placed(F.col("point"), centroids, drift))
    return written(placed.select("vec_id", "point", "was", "to.cluster", "to.entry")
                   .sortWithinPartitions("cluster", "entry"), "heaps")


def _entries(heaps: DataFrame, above: np.ndarray, upto: np.ndarray | None = None) -> DataFrame:
    """The entries above one drift and, if given, not above another."""
    def wanted(cluster: int) -> Column:
        own = (F.col("cluster") == cluster) & (F.col("entry") > float(above[cluster]))
        return own if upto is None else own & (F.col("entry") <= float(upto[cluster]))

    return heaps.where(reduce(Column.__or__, map(wanted, range(len(above)))))


def _changes(heap: DataFrame, clusters: int, dims: int) -> np.ndarray:
    """What the new entries add to each cluster: the number of vectors, then the sum of each component."""
    moved = heap.where(~F.col("was").eqNullSafe(F.col("cluster"))).select("point", F.explode(F.array(
        F.struct(F.col("cluster").alias("of"), F.lit(1).cast("bigint").alias("sign")),
        F.struct(F.col("was").alias("of"), F.lit(-1).cast("bigint").alias("sign")))).alias("side"))
    sums = (moved.where("side.of is not null").groupBy("side.of")
            .agg(F.sum("side.sign"), *[F.sum(F.col("side.sign") * F.col("point")[i]) for i in range(dims)]))
    changes = np.zeros((clusters, dims + 1), np.int64)
    for cluster, *values in sums.collect():
        changes[cluster] = values
    return changes


def _drifted(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster shrink: its own centroid's way plus the longest of the others."""
    ways = np.sqrt(((new - old).astype(np.float64) ** 2).sum(1)) * (1 + ROUNDING)
    others = [np.delete(ways, i).max(initial=0) for i in range(len(ways))]
    return ways + others


def first_centroids(points: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of `<seed>:<id>`.  Equal ids go by their vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.point for r in points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()])


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024,
                    seed: str = "3") -> DataFrame:
    """Group `rows` (vec_id, embedding) around centroids; one row per usable vector.

    Vectors count as whole numbers, floor(scale * x).  Those with another number of components than
    `dims`, or with null, infinite or undefined ones, are left out.  Each round assigns all vectors to
    their nearest centroid and moves every centroid to the floor of its vectors' mean.  A centroid
    without vectors stays.  With fewer vectors than `clusters`, each starts a cluster.  Repeated rows
    count each, and other columns are ignored.  Scaled components of 2**27 or more raise an error.

    Columns: vec_id, cluster, distance (squared), the sum of distances over the cluster and over all
    vectors, and the SHA-256 of the centroid's components as text.
    """
    points = usable(rows, dims).select("vec_id", whole_numbers(F.col("embedding"), scale).alias("point"))
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], RESULT)
    heaps = rows.sparkSession.read.schema(HEAP)
    drift, totals = np.zeros(len(centroids)), np.zeros((len(centroids), dims + 1), np.int64)
    paths = [_push(points.withColumn("was", F.lit(None).cast("int")), centroids, drift)]
    for _ in range(rounds):
        totals += _changes(heaps.parquet(paths[-1]), len(centroids), dims)
        counts = totals[:, :1]
        moved = np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), centroids)
        if (moved == centroids).all():
            break  # nothing can change any more
        before, drift = drift, drift + _drifted(centroids, moved)
        centroids = moved
        popped = _entries(heaps.parquet(*paths), before, drift).select("vec_id", "point", F.col("cluster").alias("was"))
        paths.append(_push(popped, centroids, drift))
    return _measured(_entries(heaps.parquet(*paths), drift), centroids)


def _measured(entries: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Distances to the final centroids, and their sums."""
    spark = entries.sparkSession
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    centres = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    squares = F.zip_with("point", "centroid", lambda a, b: (a - b) * (a - b))
    distances = stored(entries.join(F.broadcast(centres), "cluster").select(
        "vec_id", "cluster", F.aggregate(squares, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("distance")), "distances")
    sums = dict(distances.groupBy("cluster").agg(F.sum("distance")).collect())
    figures = spark.createDataFrame([(i, sums[i], sum(sums.values()), names[i]) for i in sums],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return distances.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark, root: str) -> DataFrame:
    """All embeddings in eight clusters after ten rounds."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
