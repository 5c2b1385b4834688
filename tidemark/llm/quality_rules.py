"""Rules that tell prose from junk by how its characters and common words are spread.

First come base rules on length and repetition.  A text that passes them is compared
with references, one for each language, which are the median shares of character
classes and of common words over all the corpus's texts that pass the base rules.  For languages
without a list of common words, the corpus's own most frequent ones serve.  Scripts without spaces
are cut into short pieces for that; the base rules count words between white space in every language.  The
Jensen-Shannon distance to the closest reference decides.  Short texts have uneven word counts, so the word
distance only counts from a minimum length on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored
from tidemark.sources.tables import read_table

#: Frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he are this at from have or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
#: ASCII characters by class; what is left are other characters.
CHAR_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                b" \t\n\r\x0b\x0c", b".,;:!?'\"()-", b"#*$%&|<>", b"@/\\_=+~^`[]{}")
WHITE_SPACE, SYMBOLS = CHAR_CLASSES[3], CHAR_CLASSES[5]
_COLUMN = {w: i for i, w in enumerate(sorted({w for ws in COMMON_WORDS.values() for w in ws.split()}))}

#: So many frequent words stand for a language that has no list.
N_FREQUENT = 25
#: Scripts without spaces: about a word of Chinese or Japanese, and of Thai, Lao, Burmese or Khmer.
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff]{1,2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}")

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: From this many words on, the spread of common words counts.
MIN_WORDS_FOR_SPREAD = 120
#: Largest distances (0 to 1) of texts that are kept.
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.185, 0.3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three which occurs more than once."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    often = Counter(runs)
    covered, free = 0, 0  # free: first word that no counted run covers yet
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered += i + 3 - max(i, free)
            free = i + 3
    return covered


def spaced(text: str) -> str:
    """The text with spaces between words, also in scripts that have none."""
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def shares(words: Iterable[str], column: Mapping[str, int], size: int) -> np.ndarray:
    """The share of each word that has a column, and last that of all others."""
    found = np.zeros(size + 1)
    for at, n in Counter(map(column.get, words)).items():
        found[-1 if at is None else at] = n
    return found / max(1, found.sum())


def measure(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The base measures, the share of each character class and of each common word."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    counts = [len(raw) - len(raw.translate(None, kind)) for kind in CHAR_CLASSES]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    words = raw.split()
    measures = [len(words), len(text) - counts[3], counts[5], len(lines) - len(set(lines)), repeated_words(words)]
    chars = np.array([*counts, len(text) - sum(counts)], dtype=np.float64)
    return measures, chars / max(1, chars.sum()), shares(spaced(text).lower().split(), _COLUMN, len(_COLUMN))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of `p` to `q`."""
    mid = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(mid > 0, mid, 1)), 0).sum(axis=-1)

    return np.sqrt(np.maximum(0, (divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2))


def frequent_words(docs: DataFrame) -> dict[str, dict[str, int]]:
    """The words that most texts have, for each language without a list of common words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((lang, word) for lang, text in zip(batch["lang"], batch["text"], strict=True)
                            for word in set(spaced(text).lower().split()))
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "word", "n"])

    others = docs.where(~F.col("lang").isin(*COMMON_WORDS) & F.col("text").isNotNull())
    counts = (others.select(F.col("lang").cast("string"), F.col("text").cast("string"))
              .mapInPandas(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    words: dict[str, dict[str, int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= N_FREQUENT).collect():
        words.setdefault(row["lang"], {})[row["word"]] = row["place"] - 1
    return words


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the base measures and the distributions, one row per document.

    `own` has the shares of frequent words where the language has no list of common words.
    """
    frequent = frequent_words(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [measure(text) for text in batch["text"]]
            out = pd.DataFrame([m for m, _, _ in rows], columns=list(MEASURES), dtype="int64")
            out["chars"] = [c.astype(np.float32) for _, c, _ in rows]
            out["common"] = [c.astype(np.float32) for _, _, c in rows]
            out["own"] = pd.Series([
                shares(spaced(text or "").lower().split(), frequent[lang], N_FREQUENT).astype(np.float32)
                if lang in frequent else None for lang, text in zip(batch["lang"], batch["text"], strict=True)], dtype=object)
            yield pd.concat([batch[["doc_id", "lang"]].reset_index(drop=True), out], axis=1)

    fields = ", ".join(f"{name} long" for name in MEASURES)
    given = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return given.mapInPandas(run, f"doc_id long, lang string, {fields}, chars array<float>, common array<float>, own array<float>")


def references(measured: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Typical distributions of the texts of each language that pass the base rules."""
    middle = [F.array(*[F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000) for i in range(size)]).alias(name)
              for name, size in (("chars", len(CHAR_CLASSES) + 1), ("common", len(_COLUMN) + 1), ("own", N_FREQUENT + 1))]
    rows = measured.where(~F.col("base_failed") & F.col("lang").isNotNull()).groupBy("lang").agg(*middle).collect()
    return {r["lang"]: tuple(np.array(r[x]) / max(sum(r[x]), 1e-9)
                             for x in ("chars", "common" if r["lang"] in COMMON_WORDS else "own")) for r in rows}


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its base measures, both distances and whether it is kept.

    Empty and null texts have no words and fail the base rules.  Distances are to
    the closest of the languages with a list of common words and the document's own.  They are null
    where the corpus has no text to build a reference for that language from; then only the base rules count.  Repeated rows are judged each.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    measured = stored(with_measures(docs).withColumn("base_failed", failed), "quality-measures")
    known = references(measured)
    judged = measured.mapInPandas(_judge(known), "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
                                  + ", base_failed boolean, char_distance double, word_distance double")
    spread_counts = F.col("n_words") >= MIN_WORDS_FOR_SPREAD
    unlike = (F.coalesce(F.col("char_distance") > MAX_CHAR_DISTANCE, F.lit(False))
              | (spread_counts & F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))))
    return judged.withColumn("kept", ~F.col("base_failed") & ~unlike)


def _judge(known: Mapping[str, tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["doc_id", *MEASURES, "base_failed"]].copy()
            out["char_distance"] = out["word_distance"] = np.nan
            langs = batch["lang"].to_numpy(dtype=object)
            for lang in set(langs):
                at = np.flatnonzero([x == lang if lang is not None else x is None for x in langs])
                near = {x: r for x, r in known.items() if x == lang or x in COMMON_WORDS}
                if not near or lang is not None and lang not in known:
                    continue
                chars, common = (np.stack(batch[name].iloc[at].to_list()).astype(np.float64) for name in ("chars", "common"))
                own = common if lang is None or lang in COMMON_WORDS else np.stack(batch["own"].iloc[at].to_list()).astype(np.float64)
                far = np.array([[distance(chars, c), distance(common if x in COMMON_WORDS else own, w)]
                                for x, (c, w) in near.items()])
                best = far.sum(axis=1).argmin(axis=0)
                out.iloc[at, -2:] = far[best, :, np.arange(len(at))]
            yield out.astype({"char_distance": "Float64", "word_distance": "Float64"})

    return run


def judge_documents(spark, root: str) -> DataFrame:
    """The rules' verdict on every document."""
    return apply_rules(read_table(spark, root, "documents"))
