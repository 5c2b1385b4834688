"""Compress vectors into short codes: one codebook entry for each part of a vector (product quantisation).

Each task packs its vectors into chunks.  In a chunk, the parts of each position are sorted along a
Hilbert curve, so that neighbours are alike, and cut into flat blocks that keep the box around their
points and the points' sum.  A round compares the codebook entries' distances over whole boxes first.
The rival of a block is the entry nearest to the middle of its box.  Another entry is on the block's shortlist only
if some point of the box is at least as near to it as to the rival.  A block with one entry left is assigned
as a whole by its sum.  Other blocks measure their points against their shortlist alone, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import freed, shipped, stored
from tidemark.llm.vectors import checked, usable, whole_numbers
from tidemark.sources.tables import read_table

#: Vectors packed together, points of one block, and blocks measured at a time.
CHUNK, BLOCK, AT_ONCE = 32_768, 32, 1024
CHUNKS = ("vec_ids array<long>, labels array<int>, places array<int>, points array<int>, "
          "low array<int>, high array<int>, sums array<long>")
RESULT = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def hilbert_order(points: np.ndarray, bits: int = 8) -> np.ndarray:
    """The points' order along a Hilbert curve through a grid of 2**bits cells a side.

    From the highest bit on, each axis whose bit is set flips the lower bits of the first axis, and one
    whose bit isn't set swaps them with the first axis.  That turns each cell's curve so that it goes on
    where the last one ended.  The Gray code of the turned bits is then undone.
    """
    low, high = points.min(0), points.max(0)
    cells = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in cells:
            is_set = axis >> bit & 1 == 1
            swapped = np.where(is_set, 0, (cells[0] ^ axis) & lower)
            cells[0] ^= np.where(is_set, lower, swapped)
            axis ^= swapped
    place, parity = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in cells:
            parity ^= axis >> bit & 1
            place = place << 1 | parity
    return np.argsort(place, kind="stable")


def _blocks(points: np.ndarray) -> np.ndarray:
    """Points (parts, n, width) as full blocks (parts, blocks, BLOCK, width), the last point repeated."""
    missing = -points.shape[1] % BLOCK
    padded = np.concatenate([points, np.repeat(points[:, -1:], missing, axis=1)], axis=1)
    return padded.reshape(len(points), -1, BLOCK, points.shape[2])


def _packed(ids: list, labels: list, vectors: np.ndarray, parts: int) -> dict:
    n = len(vectors)
    points = vectors.reshape(n, parts, -1).transpose(1, 0, 2)
    places = np.stack([hilbert_order(part) for part in points])
    points = np.take_along_axis(points, places[:, :, None], axis=1)
    blocks = _blocks(points)
    sums = np.add.reduceat(points, np.arange(0, n, BLOCK), axis=1)
    return {"vec_ids": ids, "labels": labels, "places": places.ravel(), "points": points.ravel(),
            "low": blocks.min(2).ravel(), "high": blocks.max(2).ravel(), "sums": sums.ravel()}


def pack(vectors: DataFrame, parts: int, dims: int) -> DataFrame:
    """Vectors (vec_id, label, point) as chunks of Hilbert-sorted blocks."""
    schema = pa.schema([("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int32())),
                        *((name, pa.list_(pa.int32())) for name in ("places", "points", "low", "high")),
                        ("sums", pa.list_(pa.int64()))])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            for at in range(0, len(table), CHUNK):
                part = table.slice(at, CHUNK)
                points = checked(part["point"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
                row = _packed(part["vec_id"].to_pylist(), part["label"].to_pylist(), points, parts)
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in freed(batches):
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                yield from packed()
        if sum(map(len, held)):
            yield from packed()

    return vectors.mapInArrow(chunks, CHUNKS)


class Chunk:
    """One packed row as arrays."""

    def __init__(self, row: dict[str, pa.Scalar], parts: int) -> None:
        read = {name: row[name].values.to_numpy(zero_copy_only=False).astype(np.int64)
                for name in ("places", "points", "low", "high", "sums")}
        self.ids, self.labels = row["vec_ids"].values, row["labels"].values
        self.places = read["places"].reshape(parts, -1)
        self.size = self.places.shape[1]
        count = -(-self.size // BLOCK)
        self.points = _blocks(read["points"].reshape(parts, self.size, -1))
        self.low, self.high, self.sums = (read[name].reshape(parts, count, -1) for name in ("low", "high", "sums"))
        self.sizes = np.minimum(BLOCK, self.size - np.arange(count) * BLOCK)

    def shortlists(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each block's possible entries, in ascending order and then filled up with the first, and their number."""
        low, high, entry = self.low[:, :, None], self.high[:, :, None], codebooks[:, None]
        middle = ((2 * entry - low - high) ** 2).sum(-1).argmin(-1)
        rival = np.take_along_axis(codebooks, middle[..., None], axis=1)[:, :, None]
        way = 2 * (entry - rival)
        lead = (rival**2 - entry**2 + np.maximum(low * way, high * way)).sum(-1)
        possible = lead >= 0
        entries, counts = np.argsort(~possible, axis=-1, kind="stable"), possible.sum(-1)
        return np.where(np.arange(entries.shape[-1]) < counts[..., None], entries, entries[..., :1]), counts

    def nearest(self, codebooks: np.ndarray, single: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry and squared distance of every point of the blocks, and the number of possible entries.

        Without `single`, blocks with one possible entry aren't measured.
        """
        entries, counts = self.shortlists(codebooks)
        chosen = np.broadcast_to(entries[..., :1], self.points.shape[:-1]).copy()
        errors = np.zeros(chosen.shape, np.int64)
        lengths = 1 << np.ceil(np.log2(counts)).astype(np.int64)  # blocks with about as many entries go together
        for length in np.unique(lengths).tolist():
            parts, blocks = np.nonzero((lengths == length) & (single | (counts > 1)))
            for at in range(0, len(parts), AT_ONCE):
                part, block = parts[at:at + AT_ONCE], blocks[at:at + AT_ONCE]
                listed = entries[part, block, :length]
                squares = np.zeros((len(part), BLOCK, listed.shape[1]), np.int64)
                for axis in range(codebooks.shape[-1]):
                    away = self.points[part, block, :, axis, None] - codebooks[part[:, None], listed, axis][:, None]
                    squares += away * away
                best = squares.argmin(-1)
                chosen[part, block] = np.take_along_axis(listed, best, axis=1)
                errors[part, block] = np.take_along_axis(squares, best[..., None], axis=2)[..., 0]
        return chosen, errors, counts

    def add_to(self, totals: np.ndarray, codebooks: np.ndarray) -> None:
        """Add the points' number and sum to the totals (parts, entries, 1 + width) of their nearest entries."""
        chosen, _, counts = self.nearest(codebooks, single=False)
        part, block = np.nonzero(counts == 1)
        whole = np.concatenate([self.sizes[block][:, None], self.sums[part, block]], axis=1)
        np.add.at(totals, (part, chosen[part, block, 0]), whole)
        real = np.arange(BLOCK) < self.sizes[:, None]
        part, block, place = np.nonzero((counts > 1)[:, :, None] & real)
        slot = part * codebooks.shape[1] + chosen[part, block, place]
        flat = totals.reshape(-1, totals.shape[-1])
        flat[:, 0] += np.bincount(slot, minlength=len(flat))
        for axis in range(codebooks.shape[-1]):  # sums of a chunk stay below 2**53, where floats are exact
            values = self.points[part, block, place, axis]
            flat[:, 1 + axis] += np.bincount(slot, values, len(flat)).astype(np.int64)

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's entries (n, parts) and the sum of its squared distances."""
        chosen, errors, _ = self.nearest(codebooks, single=True)
        back = np.argsort(self.places, axis=1)
        chosen, errors = (np.take_along_axis(x.reshape(len(x), -1)[:, :self.size], back, axis=1) for x in (chosen, errors))
        return chosen.T, errors.sum(0)


def _chunks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[Chunk]:
    for batch in freed(batches):
        for i in range(len(batch)):
            yield Chunk({name: batch.column(name)[i] for name in batch.schema.names}, parts)


def refined(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the floor of its points' mean; one without points stays."""
    parts, entries, width = codebooks.shape
    fields = [f"v{i}" for i in range(width + 1)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for chunk in _chunks(batches, parts):
            chunk.add_to(totals, codebooks)
        flat = totals.reshape(-1, width + 1)
        used = np.flatnonzero(flat[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(flat[used, i]) for i in range(width + 1))],
                                         names=["slot", *fields])

    sums = chunks.mapInArrow(add, "slot long, " + ", ".join(f"{f} long" for f in fields)).groupBy("slot").agg(*map(F.sum, fields))
    new = codebooks.reshape(-1, width).copy()
    for slot, count, *values in sums.collect():
        new[slot] = [value // count for value in values]
    return new.reshape(codebooks.shape)


def coded(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every packed vector."""
    digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, len(codebooks)):
            entries, errors = chunk.codes(codebooks)
            text = np.ascontiguousarray(digits[entries]).view(f"U{2 * len(codebooks)}").ravel()
            yield pa.RecordBatch.from_arrays([chunk.ids, chunk.labels, pa.array(text.tolist(), pa.string()), pa.array(errors)],
                                             names=["vec_id", "label", "code", "error"])

    return chunks.mapInArrow(code, "vec_id long, label int, code string, error long")


def compress_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, dims: int = 64,
                     scale: int = 256) -> DataFrame:
    """Codes of the usable vectors of `rows` (vec_id, embedding, label); one row each.

    Vectors count as whole numbers, floor(scale * x), and are cut into `parts` equal parts.  Those with
    another number of components than `dims`, or with null, infinite or undefined ones, are left out.  The
    codebook of each position starts as that part of the vectors with the smallest ids, of equal ids
    the smaller vector; with fewer vectors it is shorter.  At a tie the lower entry wins.  Repeated rows
    count each, and other columns are ignored.  Scaled components of 2**27 or more raise an error.

    Columns: vec_id, code (two hex digits a part), error (squared distance to the coded vector), the sum of
    errors over all vectors of the same label, null being one, and the SHA-256 of all codebooks as text.
    """
    if dims % parts or not 1 <= entries <= 256:
        raise ValueError("dims must be a multiple of parts, and entries must be 1 to 256")
    vectors = usable(rows, dims).select("vec_id", F.col("label").cast("int"),
                                        whole_numbers(F.col("embedding"), scale).alias("point"))
    first = [r.point for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).collect()]
    if not first:
        return rows.sparkSession.createDataFrame([], RESULT)
    codebooks = np.array(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    chunks = stored(pack(vectors, parts, dims), "vector-blocks")
    for _ in range(rounds):
        codebooks = refined(chunks, codebooks)
    name = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = stored(coded(chunks, codebooks), "vector-codes")
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (codes.join(shipped(errors), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")))


def compress_embeddings(spark, root: str) -> DataFrame:
    """Codes of all embeddings: 16 parts with 64 entries each."""
    return compress_vectors(read_table(spark, root, "embeddings"))
