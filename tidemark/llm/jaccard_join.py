"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

1. Each document's shingle set is cut by hash range into more parts than a similar
   set can differ in, so two similar sets have equal parts.  The number of parts depends
   on the size band of the larger set.  All documents that share a part with the same smallest
   document form a candidate group.  Groups aren't merged through common members: with enough documents,
   chance matches would tie most of them together.
2. A candidate group is compared in tiles of a bounded number of documents and shingles.
   Each set has a bitmap with the parity of the shingles
   that hash to each bit, as wide as the tile's largest set needs.  The bits in which two bitmaps differ bound the overlap from
   above.  Only pairs within the bound are intersected as sorted arrays.
3. A tile skips pairs that are already connected and returns a spanning set of links, so
   a group of thousands of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.scratch import freed, shipped, stored
from tidemark.sources.tables import read_table

#: Documents compared by one task with each other, and the shingles that each has room for.  A larger
#: set takes the room of several, so a task holds about their product.
TILE, ROOM = 1024, 1024
#: Bits of the narrowest bitmap.
LEAST_BITS = 1024
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `width` words, with A-Z lower-cased.

    Words are separated by ASCII white space.  A text with fewer words is one run.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed((runs ^ hashes[i:i + len(runs)]) * _MIX)
    return np.unique(runs)


def size_band(size: int, percent: int) -> int:
    """Sets that can be similar are in the same band or in neighbouring ones."""
    return int(np.floor(np.log(size) / np.log(100 / percent) + 1e-9))


def band_keys(hashes: np.ndarray, percent: int, band: int) -> tuple[np.ndarray, int]:
    """Keys of parts of the set, and how many of them it shares at least with every similar set.

    That holds for pairs whose larger set is in size band `band`.  Two similar sets have `alike` equal
    parts or more.  Each of the `shared` largest of those has `alike` - `shared` smaller ones next to it in
    either set, so each set leaves out so many of its smallest parts.  These hold few shingles and are often
    equal in unrelated texts.
    """
    size = len(hashes)
    largest = int(np.ceil((100 / percent) ** (band + 1))) + 1
    most = (100 - percent) * 2 * largest // (100 + percent)
    parts = most + 1 + most // 2
    alike = parts - min(most, (100 - percent) * (size + min(largest, size * 100 // percent)) // (100 + percent))
    shared = 1 + min(2, most // 8)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes * _MIX), dtype=np.uint64)])
    edges = np.searchsorted(hashes >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64)
                            * np.uint64(2**32) // np.uint64(parts))
    edges[-1] = size
    place = np.arange(parts, dtype=np.uint64) * _MIX + np.uint64(band)
    keys = _mixed((total[edges[1:]] - total[edges[:-1]]) ^ _mixed(place))
    return keys[np.argsort(np.diff(edges), kind="stable")[alike - shared:]], shared


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of parts of the set, at least one of which every similar set shares."""
    own = size_band(len(hashes), percent)
    return np.concatenate([band_keys(hashes, percent, band)[0] for band in (own, own + 1)])


def _part_rows(width: int, percent: int):
    """Rows (doc_id, key, own, shared, n, digest): one with n and digest for each document, and its part keys.

    `own` marks keys of the set's own size band, `shared` is how many of them similar sets share.  Of equal
    sets within a batch only one has keys.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("own", pa.bool_()),
                        ("shared", pa.int32()), ("n", pa.int64()), ("digest", pa.int64())])

    def rows(ids, keys, own=None, shared=None, n=None, digest=None) -> pa.RecordBatch:
        given = (ids, keys.view(np.int64), own, shared, n, None if digest is None else digest.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.nulls(len(ids), f.type) if x is None else pa.array(x, f.type)
                                           for x, f in zip(given, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                sets = [shingles(text, width) for text in batch.column(1).to_pylist()]
                sizes = np.array([len(s) for s in sets], np.int64)
                digest = np.array([np.bitwise_xor.reduce(_mixed(s + _MIX)) if len(s) else 0 for s in sets], np.uint64)
                yield rows(ids, _mixed(ids.view(np.uint64) * _MIX), n=sizes, digest=digest)
                one = np.unique(np.stack([digest, sizes.view(np.uint64)]), axis=1, return_index=True)[1]
                one = one[sizes[one] > 0]
                for above in (0, 1):
                    found = [band_keys(sets[i], percent, size_band(sizes[i], percent) + above) for i in one]
                    if found:
                        lengths = [len(keys) for keys, _ in found]
                        keys = np.concatenate([keys for keys, _ in found])
                        yield rows(np.repeat(ids[one], lengths), keys, np.full(len(keys), above == 0),
                                   np.repeat([shared for _, shared in found], lengths))

    return run, "doc_id long, key long, own boolean, shared int, n long, digest long"


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the parity of the number of shingles that hash to each bit.

    There are at least as many bits as shingles in the largest set.  With far fewer, about half of the
    bits differ whatever the sets are, and that would no longer tell unrelated sets apart.
    """
    bits = max(LEAST_BITS, 1 << (max(map(len, sets), default=1) - 1).bit_length())
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, s in zip(maps, sets, strict=True):
        odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        row[:] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return maps


def tile_links(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs of an `asked` set with any other set connect."""
    sizes, maps = np.array([len(s) for s in sets], np.int64), bitmaps(sets)
    group, links = np.arange(len(sets)), []
    for i in np.flatnonzero(asked):
        differ = np.bitwise_count(maps ^ maps[i]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum((sizes + sizes[i] - differ) // 2, np.minimum(sizes, sizes[i]))
        able = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        for j in np.flatnonzero(able & (group != group[i])):
            if group[j] == group[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _links(tiles: DataFrame, percent: int) -> DataFrame:
    """Links of each tile from rows (group, tile, asked, doc_id, hashes)."""
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("doc_id")
        sets = [np.frombuffer(h, np.uint64) for h in tile["hashes"]]
        found = tile_links(tile["doc_id"].to_numpy(), sets, tile["asked"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return tiles.groupBy("group", "tile").applyInPandas(run, "a long, b long")


def _spread(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))


def _with_hashes(given: DataFrame, tiles: DataFrame, width: int) -> DataFrame:
    """The rows (group, tile, asked, doc_id) with each document's shingles, which are made once for all its tiles."""
    @F.pandas_udf("binary")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(text, width).tobytes() for text in texts], dtype=object)

    places = stored(tiles.groupBy("doc_id").agg(F.collect_list(F.struct("group", "tile", "asked")).alias("places")),
                    "jaccard-places")
    made = given.join(shipped(places), "doc_id").select("doc_id", "places", hashes("text").alias("hashes"))
    return made.select("doc_id", "hashes", F.explode("places").alias("place")).select("place.*", "doc_id", "hashes")


def _compare(given: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within candidate groups from rows (group, doc_id, n).

    Large groups are dealt into tiles.  Every document is first compared with those of
    the group's tile 0 and its own tile.  Then the documents outside the largest component
    found so far are compared with all others.  All pairs that this leaves out are connected.
    """
    room = F.greatest("n", F.lit(ROOM))
    sizes = members.groupBy("group").agg(F.ceil(F.sum(room) / (TILE * ROOM)).cast("long").alias("tiles"))
    dealt = stored(members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("tiles"))),
                   "jaccard-members")
    row = ["group", "tile", "asked", "doc_id"]
    first = dealt.where("own > 0").select("*", F.col("own").alias("tile"), F.lit(True).alias("asked")).select(row).union(
        dealt.where("own = 0").select("*", _spread(F.col("tiles")).alias("tile"))
        .withColumn("asked", F.col("tile") == 0).select(row))
    links = stored(_links(_with_hashes(given, first, width), percent), "jaccard-links")
    large = dealt.where("tiles > 1")
    if large.isEmpty():
        return links
    found = connected_components(links)
    placed = (large.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    most = (placed.groupBy("group", "component").agg(F.sum(room).alias("room")).groupBy("group")
            .agg(F.max_by("component", F.struct("room", "component")).alias("most"), F.sum("room").alias("all"),
                 F.max("room").alias("in_most"))
            .withColumn("asked_tiles", F.ceil((F.col("all") - F.col("in_most")) / (TILE * ROOM)).cast("long"))
            .where("asked_tiles > 0").select("group", "most", "asked_tiles"))
    rest = placed.join(most, "group")
    asked = (rest.where("component <> most").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), "asked_tiles"))
             .select("*", _spread(F.col("tiles")).alias("against")).withColumn("asked", F.lit(True)))
    others = (rest.select("*", _spread(F.col("asked_tiles")).alias("part"))
              .withColumn("against", F.col("own")).withColumn("asked", F.lit(False)))
    tile = F.col("part") * F.col("tiles") + F.col("against")
    second = asked.withColumn("tile", tile).select(row).union(others.withColumn("tile", tile).select(row))
    return links.union(_links(_with_hashes(given, second, width), percent))


def candidate_groups(found: DataFrame, ones: DataFrame) -> DataFrame:
    """Groups (group, doc_id, n) that hold every similar pair of different sets.

    `found` has rows (doc_id, hub, several, shared) for each key that `several` documents have, with the smallest
    of them as `hub`; `ones` has for each doc_id the document `one` that stands for its set, and its size n.
    """
    pairs = (found.groupBy("hub", "doc_id")
             .agg(F.count(F.lit(1)).alias("keys"), F.max("several").alias("several"), F.min("shared").alias("shared"))
             # a key of two documents ties only them, and similar ones share more
             .where("several > 2 OR keys >= shared OR hub = doc_id"))
    members = stored(pairs.join(ones, "doc_id").groupBy(F.col("hub").alias("group"), F.col("one").alias("doc_id"))
                     .agg(F.max("n").alias("n")), "jaccard-groups")
    # near copies meet again under other keys: a group within another one has nothing to add
    least = members.groupBy("doc_id").agg(F.min("group").alias("least"))
    kept = (members.join(least, "doc_id").groupBy("group")
            .agg(F.count(F.lit(1)).alias("size"), F.min("least").alias("low"), F.max("least").alias("high"))
            .where("size > 1 AND (low <> high OR low = group)").select("group"))
    return members.join(kept, "group")


def _shared_keys(given: DataFrame, width: int, percent: int) -> DataFrame:
    """The documents' sizes and digests, and the keys that several of them have, see `_part_rows`."""
    run, schema = _part_rows(width, percent)
    key = Window.partitionBy("key", F.col("n").isNull())
    return stored(given.mapInArrow(lambda batches: freed(run(batches)), schema)
                  .select("doc_id", "shared", "n", "digest", F.min("doc_id").over(key).alias("hub"),
                          F.count(F.lit(1)).over(key).alias("several"), F.max("own").over(key).alias("own"))
                  # without a set of the key's own band, the smaller sets meet in theirs
                  .where("n IS NOT NULL OR several > 1 AND own").drop("own"), "jaccard-candidates")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100.  Documents without words link with
    nothing.  Rows that repeat a doc_id count as one document but keep a row each; rows without
    a doc_id give none.  Other columns are ignored.
    """
    given = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = _shared_keys(given, width, percent)
    sets = found.where("n IS NOT NULL").select("doc_id", "n", "digest")
    same = sets.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("one"))
    ones = sets.join(same, ["digest", "n"]).select("doc_id", "one", "n")
    copies = ones.where("doc_id <> one").select(F.col("doc_id").alias("a"), F.col("one").alias("b"))
    links = _compare(given, candidate_groups(found.where("n IS NULL"), ones), width, percent)
    components = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    return (sets.join(components, "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, and all documents without an id."""
    extra = jaccard_components(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(shipped(stored(extra, "near-copies")), "doc_id", "left_anti").select(docs.columns)


def join_similar_documents(spark, root: str) -> DataFrame:
    """Components of all documents that share 90 % of their three-word shingles."""
    return jaccard_components(read_table(spark, root, "documents"), width=3, percent=90)
