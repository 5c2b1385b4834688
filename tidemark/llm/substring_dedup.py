"""Remove passages that other documents had first.

Texts are cut into units at line breaks, punctuation and capitalised words.  Long sentences are
also cut between certain letters and before doubled words, so a passage that starts or ends inside a sentence
still gives units of its own, wherever it is pasted.  Units are normalised and hashed.

Single units recur by chance, more of them the larger the corpus.  So passages are compared as
runs of neighbouring units that together have many words.  All runs with equal digests form a group
across the corpus.  The one in the document of the lowest id stays, and the others are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.scratch import freed, stored
from tidemark.sources.tables import read_table

#: Passages are removed from this many words on.
MIN_WORDS = 30
_BREAK = re.compile(r"\n|(?<=[.!?,;:])\s|\s(?=[A-ZÀ-ÖØ-Þ][a-zß-ÿ])|(?<=[dnryDNRY])\s(?=[a-mA-M])|\s(?=(\S+)\s\1\s)")
#: Scripts that don't separate words: Thai to Myanmar, Khmer, and Japanese and Chinese.  Up to two characters count as a word.
_UNSPACED = re.compile("[\u0e01-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]{1,2}")
_UNSPACED_BREAK = re.compile(_BREAK.pattern + "|(?<=[。！？，、；：])")
#: An odd number and its inverse modulo 2^64, for digests of runs.
_STEP = 0x9E3779B97F4A7C1B
_STEP_BACK = pow(_STEP, -1, 2**64)
_REMOVED = "struct<text:string,removed:array<struct<start:int,end:int>>>"


def units(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and lower-cased words of each unit that has words."""
    found, start = [], 0
    unspaced = not text.isascii() and _UNSPACED.search(text)
    breaks = (_UNSPACED_BREAK if unspaced else _BREAK).finditer(text)
    for end, after in [(m.start(), m.end()) for m in breaks] + [(len(text), len(text))]:
        own = text[start:end].lower()
        if words := (_UNSPACED.sub(r" \g<0> ", own) if unspaced else own).split():
            found.append((start, end, words))
        start = after
    return found


def unit_runs(text_of: np.ndarray, n_words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last unit of the shortest runs that reach `min_words`, from each unit on and back from each.

    Both directions are needed: together they cover every unit of any longer run, up to its ends.
    """
    ends = np.cumsum(n_words)
    begins, at = ends - n_words, np.arange(len(ends))
    last = np.searchsorted(ends, begins + min_words)
    first = np.searchsorted(begins, ends - min_words, side="right") - 1
    onward = text_of[np.minimum(last, len(at) - 1)] == text_of
    onward &= last < len(at)
    back = (first >= 0) & (text_of[first] == text_of) & (last[first] != at)
    return np.concatenate([at[onward], first[back]]), np.concatenate([last[onward], at[back]])


def run_digests(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A digest of each run's units in their order, the same wherever the run stands."""
    powers, back = (np.cumprod(np.r_[np.uint64(1), np.full(len(digests), x, np.uint64)]) for x in (_STEP, _STEP_BACK))
    sums = np.r_[np.uint64(0), np.cumsum(digests * powers[:-1])]
    return (sums[last + 1] - sums[first]) * back[first]


def without_repeats(text: str | None, runs: Iterable[int]) -> tuple[str | None, list[tuple[int, int]]]:
    """The text without these runs of units, and their offsets in code points.

    A run is given as 2^32 times its first unit plus its last.
    """
    removed: list[tuple[int, int]] = []
    places, through = None, -1
    for run in sorted(runs):
        places = places or units(text or "")
        first, last = run >> 32, run & 0xFFFFFFFF
        start = places[first][0]
        if removed and first <= through + 1:
            start, _ = removed.pop()
        through = max(through, last)
        removed.append((start, places[through][1]))
    for a, b in reversed(removed):
        text = text[:a] + text[b:]
    return text, removed


def _run_rows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Rows (digest, rank, text_key, run, again), `again` for repeats within the batch.

    Only the first of equal runs in a batch goes on under its digest, so a passage that very many
    documents share stays a small group.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            rank, text_key, texts = whole.slice(at, 2000).columns
            digests, n_words, sizes = [], [], []
            for t in texts:
                found = units(t.as_py() or "")
                digests.append(np.fromiter((xxh64_intdigest(" ".join(words)) for _, _, words in found), np.uint64))
                n_words.append(np.fromiter((len(words) for _, _, words in found), np.int64))
                sizes.append(len(found))
            if not sum(sizes):
                continue
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            first, last = unit_runs(text_of, np.concatenate(n_words), min_words)
            digest = run_digests(np.concatenate(digests), first, last).view(np.int64)
            owner = text_of[first]
            before = (np.cumsum(sizes) - sizes)[owner]
            run = (first - before << 32) + last - before
            doc, text = (c.to_numpy(zero_copy_only=False)[owner] for c in (rank, text_key))
            order = np.lexsort((run, text, doc, digest))
            digest, doc, text, run = (x[order] for x in (digest, doc, text, run))
            new = np.r_[True, digest[1:] != digest[:-1]][:len(digest)]
            start = np.maximum.accumulate(np.where(new, np.arange(len(digest)), 0))
            again = (doc != doc[start]) | (text != text[start]) | (run != run[start])
            keep = new | again
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(again, text ^ run, digest)[keep]), pa.array(doc[keep]), pa.array(text[keep]),
                 pa.array(run[keep]), pa.array(again[keep])],
                names=["digest", "rank", "text_key", "run", "again"])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and `removed`, their original offsets.

    `n_chars`, where present, is brought up to date.  Other columns stay.  Null and empty
    texts stay as they are; a text that consists of repeats becomes empty.  Documents rank by
    doc_id, those without one last, and equal rows count as one document and keep the same text.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    text_key = F.xxhash64("text")
    given = docs.select(rank.alias("rank"), text_key.alias("text_key"), F.col("text").cast("string"))
    rows = given.mapInArrow(lambda batches: freed(_run_rows(batches, min_words)),
                            "digest long, rank long, text_key long, run long, again boolean")
    place = F.struct("rank", "text_key", "run")
    first = F.first(place).over(Window.partitionBy("digest", "again").orderBy("rank", "text_key", "run"))
    repeats = stored(rows.withColumn("first", first).where(F.col("again") | (F.col("first") != place))
                     .groupBy("rank", "text_key").agg(F.collect_set("run").alias("runs")), "repeated-runs")

    @F.pandas_udf(_REMOVED)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, which in batches:
            yield pd.DataFrame([without_repeats(t, () if runs is None else map(int, runs))
                                for t, runs in zip(texts, which, strict=True)], columns=["text", "removed"])

    whole = docs.select(F.struct("*").alias("doc"), rank.alias("rank"), text_key.alias("text_key"))
    done = (whole.join(repeats, ["rank", "text_key"], "left")
            .select("doc", cut(F.col("doc.text").cast("string"), "runs").alias("cut")))
    new = {"text": F.col("cut.text"), "n_chars": F.length("cut.text").cast("long")}
    return done.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed"],
                       F.col("cut.removed").alias("removed"))


def dedupe_passages(spark, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(read_table(spark, root, "documents")).select("doc_id", "text", "removed")
