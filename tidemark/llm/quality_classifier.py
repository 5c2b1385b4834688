"""A factorisation machine that scores how likely a text is good training data.

A text's features are its hashed words and figures on its structure and size.  Every pair
of features interacts through the product of two short vectors.  The sum over all pairs
equals half of (square of the sum minus sum of the squares) in each dimension, so a score takes
time in proportion to the features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import freed
from tidemark.sources.tables import read_table

WORD_BUCKETS = 1 << 15
FACTORS = 4
#: At most so many labelled documents are fitted, the first by a hash of their id.
MAX_FITTED = 12_000
ROUNDS, BATCH, RATE, DECAY = 12, 256, 0.02, 1e-5

_LOWER, _UPPER = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS, _SPACE = b"0123456789", b" \t\n\r\x0b\x0c"
_STOPS, _SYMBOLS, _BARS = b".,;:?", b"#*$%&<>!@~^=+_", b"|/\\[]{}"


def structure(raw: bytes, words: Sequence[bytes]) -> list[float]:
    """Figures on a text's size and structure, each about 0 to 1."""
    size, n = max(1, len(raw)), max(1, len(words))
    shares = [(len(raw) - len(raw.translate(None, kind))) / size
              for kind in (_LOWER, _UPPER, _DIGITS, _SPACE, _STOPS, _SYMBOLS, _BARS)]
    lines = raw.split(b"\n")
    return [*shares, np.log1p(len(raw)) / 12, np.log1p(n) / 10, min(1.0, size / n / 20),
            len(set(words)) / n, len(set(lines)) / len(lines), np.sqrt(shares[5]), np.sqrt(shares[6]),
            np.sqrt(shares[1]), np.sqrt(shares[2])]


N_FIGURES = len(structure(b"", ()))


def features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all texts one after another, where each text starts, and their figures."""
    buckets, figures = [], np.zeros((len(texts), N_FIGURES))
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        figures[i] = structure(raw, words)
        buckets.append(np.unique(np.fromiter(map(crc32, set(words)), np.uint32) % WORD_BUCKETS))
    starts = np.cumsum([0, *map(len, buckets)])
    return np.concatenate([*buckets, np.zeros(0, np.uint32)]).astype(np.int64), starts, figures


@dataclass
class FactorisationMachine:
    """Weights of one bias, of the words and of the figures, and the vectors of both."""

    bias: float
    word_weights: np.ndarray
    word_factors: np.ndarray
    figure_weights: np.ndarray
    figure_factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self, figures: np.ndarray) -> np.ndarray:
        return np.clip((figures - self.mean) / self.spread, -4, 4) / 2

    def parts(self, buckets: np.ndarray, starts: np.ndarray, x: np.ndarray):
        """Each text's raw score, its summed vectors, and the value its words have."""
        sizes = np.diff(starts)
        value = 1 / np.sqrt(np.maximum(1, sizes))

        def summed(rows: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0)])
            return total[starts[1:]] - total[starts[:-1]]

        factors = self.word_factors[buckets]
        vectors = value[:, None] * summed(factors) + x @ self.figure_factors
        squares = (value**2)[:, None] * summed(factors**2) + x**2 @ self.figure_factors**2
        linear = value * summed(self.word_weights[buckets][:, None])[:, 0] + x @ self.figure_weights
        return self.bias + linear + (vectors**2 - squares).sum(axis=1) / 2, vectors, value

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        buckets, starts, figures = features(texts)
        raw, _, _ = self.parts(buckets, starts, self.scaled(figures))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(texts: Sequence[str | None], labels: Sequence[int]) -> FactorisationMachine:
    """Fit on texts at hand."""
    return fit_features(features(texts), labels)


def fit_features(given: tuple[np.ndarray, np.ndarray, np.ndarray], labels: Sequence[int]) -> FactorisationMachine:
    """Fit on what `features` gives, by gradient steps with per-weight rates.  Without both labels, every score is 0.5."""
    rng = np.random.default_rng(7)
    y = np.asarray(labels, dtype=float)
    buckets, starts, figures = given
    model = FactorisationMachine(
        0.0, np.zeros(WORD_BUCKETS), np.zeros((WORD_BUCKETS, FACTORS)), np.zeros(N_FIGURES),
        np.zeros((N_FIGURES, FACTORS)), np.zeros(N_FIGURES), np.ones(N_FIGURES))
    if len(set(labels)) < 2:
        return model
    model.mean, model.spread = figures.mean(axis=0), np.maximum(figures.std(axis=0), 1e-3)
    model.bias = float(np.log(y.mean() / (1 - y.mean())))
    model.word_factors = rng.normal(0, 0.02, (WORD_BUCKETS, FACTORS))
    model.figure_factors = rng.normal(0, 0.02, (N_FIGURES, FACTORS))
    x_all = model.scaled(figures)
    weights = [model.word_weights, model.word_factors, model.figure_weights, model.figure_factors]
    moved = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(ROUNDS):
        order = rng.permutation(len(y))
        for at in range(0, len(y), BATCH):
            chosen = order[at:at + BATCH]
            sizes = np.diff(starts)[chosen]
            own = np.concatenate([[0], np.cumsum(sizes)])
            text_of = np.repeat(np.arange(len(chosen)), sizes)
            words = buckets[np.repeat(starts[chosen] - own[:-1], sizes) + np.arange(own[-1])]
            x = x_all[chosen]
            raw, vectors, value = model.parts(words, own, x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[chosen]) / len(chosen)
            pull = (error * value)[text_of]
            by_word = [np.bincount(words, pull, WORD_BUCKETS)]
            own_part = np.bincount(words, (error * value**2)[text_of], WORD_BUCKETS)
            by_factor = np.stack([np.bincount(words, pull * vectors[text_of, f], WORD_BUCKETS)
                                  for f in range(FACTORS)], axis=1) - own_part[:, None] * model.word_factors
            steps = [by_word[0], by_factor, x.T @ error,
                     x.T @ (error[:, None] * vectors) - (error @ x**2)[:, None] * model.figure_factors]
            model.bias -= RATE * float(error.sum())
            for w, g, seen in zip(weights, steps, moved, strict=True):
                g = g + DECAY * w
                seen += g**2
                w -= RATE * 4 * g / np.sqrt(seen)
    return model


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, whose labels are never fitted."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's features in place of the text, which can be of any length."""
    for batch in freed(batches):
        buckets, starts, figures = features(batch["text"].to_list())
        yield pd.DataFrame({"place": batch["place"], "quality": batch["quality"], "figures": list(figures),
                            "buckets": [buckets[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]})


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = MAX_FITTED) -> FactorisationMachine:
    """Fit on at most `most` labelled documents outside the held-out third.

    Labels without a document, and null labels, are ignored; of several labels for one
    document the lowest counts.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select(F.xxhash64("doc_id").alias("place"), F.col("quality").cast("int"), F.col("text").cast("string"))
            .mapInPandas(_feature_rows, "place long, quality int, figures array<double>, buckets array<int>")
            .orderBy("place").limit(most).toPandas())
    buckets = [np.asarray(b, np.int64) for b in rows["buckets"]]
    figures = np.array([np.asarray(f, float) for f in rows["figures"]]).reshape(-1, N_FIGURES)
    return fit_features((np.concatenate([*buckets, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, buckets)]), figures),
               rows["quality"].to_list())


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """Score of a text, 0 to 1; a null text scores as an empty one."""
    shared = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in freed(batches):
            yield pd.Series(np.concatenate([np.zeros(0)] + [
                shared.score(batch.iloc[i:i + 500].to_list()) for i in range(0, len(batch), 500)]))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Only the text is scored.  Repeated rows are scored each.
    """
    model = fit_on_labels(docs, labels)
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose text scores at least `least`, with all their columns."""
    return docs.where(quality_score(fit_on_labels(docs, labels), F.col("text")) >= least)


def classify_documents(spark, root: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
