"""Clusters and codes of vectors, against plain versions that compare everything."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import centroids, vector_codes

#: `cluster`, `point`, `entry` and `error` are also names that the operators use inside.
SCHEMA = ("vec_id long, embedding array<float>, label int, cluster string, point int, entry int, was int, "
          "code int, error string, place int")
EXTRA = ("x", 1, 2, 3, 4, "y", 5)


def embeddings(spark, n=700, dims=64, seed=4):
    """Random vectors around a few centres, with one vector repeated often, and rows that can't be used."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, dims))[rng.integers(0, 12, n)] / 4 + rng.normal(size=(n, dims)) / 8
    vectors[n // 3:n // 2] = vectors[0]
    rows = [(int(i // 2 if i < 40 else i), [float(x) for x in v.astype(np.float32)], None if i % 7 == 0 else int(i % 5))
            for i, v in enumerate(vectors)]
    odd = [(9001, None, 1), (9002, [], 1), (9003, [None] * dims, 1), (9004, [float("nan")] + [0.0] * (dims - 1), 1),
           (9005, [float("-inf")] * dims, None), (9006, [1.0] * (dims + 1), 1), (None, [0.5] * dims, None)]
    frame = spark.createDataFrame([(*r, *EXTRA) for r in rows + odd], SCHEMA).repartition(5)
    return frame, [*rows, odd[-1]]


def scaled(rows, scale):
    return np.floor(np.array([r[1] for r in rows], np.float64) * scale).astype(np.int64)


def nearest(points, entries):
    squares = ((points[:, None] - entries[None]) ** 2).sum(-1)
    return squares.argmin(1), squares.min(1)


def means(points, chosen, entries):
    return np.array([points[chosen == i].sum(0) // (chosen == i).sum() if (chosen == i).any() else old
                     for i, old in enumerate(entries)])


@pytest.mark.parametrize(("clusters", "rounds"), [(8, 10), (1, 2), (3, 0)])
def test_clusters_equal_plain_k_means(spark, clusters, rounds):
    frame, rows = embeddings(spark)
    points = scaled(rows, 1024)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(),
                                                    points[i].tolist()))
    centres = points[order[:clusters]]
    for _ in range(rounds):
        centres = means(points, nearest(points, centres)[0], centres)
    chosen, distance = nearest(points, centres)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = [(rows[i][0], int(c), int(d), int(distance[chosen == c].sum()), int(distance.sum()), names[c])
            for i, (c, d) in enumerate(zip(chosen, distance, strict=True))]
    got = [tuple(r) for r in centroids.cluster_vectors(frame, clusters, rounds).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_later_rounds_pop_only_expired_entries(spark, monkeypatch):
    frame, rows = embeddings(spark)
    pushed = []
    push = centroids._push
    monkeypatch.setattr(centroids, "_push", lambda *args: pushed.append(push(*args)) or pushed[-1])
    centroids.cluster_vectors(frame, clusters=4).count()
    sizes = [spark.read.schema(centroids.HEAP).parquet(path).count() for path in pushed]
    assert sizes[0] == len(rows) and min(sizes[1:]) < len(rows) / 2


@pytest.mark.parametrize("entries", [64, 5])
def test_codes_equal_plain_quantisation(spark, entries, monkeypatch):
    frame, rows = embeddings(spark, dims=32)
    points = scaled(rows, 256).reshape(len(rows), 8, 4).transpose(1, 0, 2)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, points[:, i].ravel().tolist()))
    books = [part[order[:entries]] for part in points]
    for _ in range(2):
        books = [means(part, nearest(part, book)[0], book) for part, book in zip(points, books, strict=True)]
    found = [nearest(part, book) for part, book in zip(points, books, strict=True)]
    errors = sum(f[1] for f in found)
    name = hashlib.sha256(",".join(map(str, np.array(books).ravel().tolist())).encode()).hexdigest()
    want = [(rows[i][0], "".join(f"{f[0][i]:02x}" for f in found), int(errors[i]),
             int(sum(e for e, r in zip(errors, rows, strict=True) if r[2] == rows[i][2])), name) for i in range(len(rows))]
    monkeypatch.setattr(vector_codes, "CHUNK", 100)
    got = [tuple(r) for r in vector_codes.compress_vectors(frame, parts=8, entries=entries, dims=32).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_neighbours_touch(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    walk = cells[vector_codes.hilbert_order(cells, bits)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_no_usable_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, *EXTRA)], SCHEMA)
    assert centroids.cluster_vectors(empty).collect() == [] and vector_codes.compress_vectors(empty).collect() == []


def test_components_too_large_for_exact_distances_are_an_error(spark):
    huge = spark.createDataFrame([(1, [3e30] * 64, 1, *EXTRA)], SCHEMA)
    for operator in (centroids.cluster_vectors, vector_codes.compress_vectors):
        with pytest.raises(Exception, match="scaled component"):
            operator(huge).collect()
