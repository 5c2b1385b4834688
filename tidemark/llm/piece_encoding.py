"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

Pieces never reach across the start of a word, so words are encoded on their own and each
task remembers the words it has seen.  The new words of a batch are concatenated and
indexed by a suffix array.  A binary search finds all places of every piece.  The
places, sorted by position, are the edges that can join neighbouring tokens.
Starting from single characters, each word takes its best edge again and again until none is
left, which gives the same pieces as the model's own encoder.  Short words do so together,
one edge each at a time.  A long word keeps its edges in a heap.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import freed
from tidemark.sources.tables import read_table

#: SentencePiece writes a blank as this character.
BLANK = "▁"
#: Words that a task remembers, and their letters; with more, it forgets them all before the next texts.
REMEMBERED, REMEMBERED_LETTERS = 200_000, 4_000_000
#: Letters indexed by one suffix array (a longer word has its own), and texts encoded at a time.
INDEXED, AT_ONCE = 200_000, 500
#: Words with more letters are joined by a heap.
LONG = 100
_WORD = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")


class PieceEncoder:
    """The pieces of one model, ready to be searched for."""

    def __init__(self, model: bytes) -> None:
        given = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(given.vocab_size())
        names = [given.id_to_piece(i) for i in ids]
        special = [given.is_control(i) or given.is_unknown(i) or given.is_byte(i) for i in ids]
        usable = [i for i in ids if not special[i] and not given.is_unused(i)]
        if any(BLANK in names[i].lstrip(BLANK) or "\n" in names[i][1:] for i in usable):
            raise ValueError("the model has pieces that reach across words")
        self.unknown = given.unk_id()
        self.bytes = {int(names[i][3:5], 16): i for i in ids if given.is_byte(i)}
        self.output = [bytes([int(names[i][3:5], 16)]) if given.is_byte(i) else
                       b"" if given.is_control(i) else
                       " ⁇ ".encode() if given.is_unknown(i) else names[i].replace(BLANK, " ").encode() for i in ids]
        self.longest = max(len(names[i]) for i in usable)
        self.letters = {c: n for n, c in enumerate(sorted({c for i in usable for c in names[i]}), 1)}
        self.ids = np.array(usable)
        self.sizes = np.array([len(names[i]) for i in usable])
        self.rank = np.full(given.vocab_size(), np.iinfo(np.int64).max)
        self.rank[self.ids] = np.unique([-given.get_score(i) for i in usable], return_inverse=True)[1]
        codes = np.zeros((len(usable), self.longest), ">u2")
        after = np.full((len(usable), self.longest), 0xFFFF, ">u2")
        for row, last, i in zip(codes, after, usable, strict=True):
            row[:len(names[i])] = last[:len(names[i])] = [self.letters[c] for c in names[i]]
        self.first, self.last = (x.view(f"S{2 * self.longest}").ravel() for x in (codes, after))
        self.known: dict[str, bytes] = {}
        self.known_letters = 0

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """The piece of each length at each position of the text, or -1."""
        padded = np.concatenate([codes, np.zeros(self.longest, np.uint16)]).astype(">u2")
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[:len(codes)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        low, high = np.searchsorted(ranked, self.first), np.searchsorted(ranked, self.last, "right")
        times = high - low
        piece = np.repeat(np.arange(len(times)), times)
        at = order[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)]
        table = np.full((len(codes), self.longest + 1), -1, np.int32)
        table[at, self.sizes[piece]] = self.ids[piece]
        return table

    def join_long(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of a word's tokens from its rows of the edge table.

        An edge in the heap is void once its token has another size or right neighbour.
        """
        size = [1] * len(table)
        before = list(range(-1, len(table) - 1))
        at = np.flatnonzero(table[:-1, 2] >= 0)
        edges = list(zip(self.rank[table[at, 2]].tolist(), at.tolist(), [2] * len(at), strict=True))
        heapify(edges)

        def offer(left: int, right: int) -> None:
            joined = size[left] + size[right]
            if joined <= self.longest and (piece := table[left, joined]) >= 0:
                heappush(edges, (int(self.rank[piece]), left, joined))

        while edges:
            _, left, joined = heappop(edges)
            right = left + size[left]
            if not size[left] or right == len(size) or size[left] + size[right] != joined:
                continue
            size[left], size[right] = joined, 0
            if before[left] >= 0:
                offer(before[left], left)
            if left + joined < len(size):
                before[left + joined] = left
                offer(left, left + joined)
        sizes = np.array(size)
        return np.flatnonzero(sizes), sizes[sizes > 0]

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        text = "\0".join(words)
        codes = np.fromiter(map(self.letters.get, text, [0] * len(text)), np.uint16, len(text))
        table = self.edges(codes)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths - 1
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(word)) + word
        size = np.ones(len(word), np.int64)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i in np.flatnonzero(lengths > LONG):
            at, sizes = self.join_long(table[starts[i]:starts[i] + lengths[i]])
            done.append((np.full(len(at), i), starts[i] + at, sizes))
        short = lengths[word] <= LONG
        word, start, size = word[short], start[short], size[short]
        while len(word):
            joined = np.minimum(size[:-1] + size[1:], self.longest + 1)
            able = (word[1:] == word[:-1]) & (joined <= self.longest)
            piece = np.where(able, table[start[:-1], np.where(able, joined, 0)], -1)
            candidate = np.flatnonzero(piece >= 0)
            best = candidate
            if len(candidate):  # of each word, the edge of the best rank, and of those the leftmost
                own = word[candidate]
                each = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                best = np.minimum.reduceat(self.rank[piece[candidate]] << 32 | candidate, each) & 0xFFFFFFFF
            going = np.zeros(len(words), bool)
            going[word[best]] = True
            size[best] += size[best + 1]
            kept = np.ones(len(word), bool)
            kept[best + 1] = False
            ended = ~going[word]
            done.append((word[ended], start[ended], size[ended]))
            kept &= ~ended
            word, start, size = word[kept], start[kept], size[kept]
        word, start, size = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(start)
        word, start, size = word[order], start[order], size[order]
        pieces = table[start, size]
        bounds = np.searchsorted(word, np.arange(len(words) + 1))
        lost = set(word[pieces < 0].tolist())
        for i, name in enumerate(words):
            own = slice(bounds[i], bounds[i + 1])
            if i in lost:
                found = [t for p, at in zip(pieces[own], start[own], strict=True)
                         for t in ([p] if p >= 0 else self.fallback(text[at]))]
                self.known[name] = np.array(found, np.int32).tobytes()
            else:
                self.known[name] = pieces[own].tobytes()

    def fallback(self, letter: str) -> list[int]:
        """A character that no piece has, byte by byte if the model can."""
        return [self.bytes.get(b, self.unknown) for b in letter.encode()] if self.bytes else [self.unknown]

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Piece ids of each text as 32-bit integers."""
        words = [None if t is None else _WORD.findall((BLANK + t if t else "").replace(" ", BLANK)) for t in texts]
        if len(self.known) > REMEMBERED or self.known_letters > REMEMBERED_LETTERS:
            self.known.clear()
            self.known_letters = 0
        new = list(dict.fromkeys(w for own in words if own for w in own if w not in self.known))
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        self.known_letters += int(ends[-1]) if new else 0
        for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(ends // INDEXED)) + 1):
            if len(part):
                self.learn(new[part[0]:part[-1] + 1])
        return [None if own is None else b"".join(map(self.known.__getitem__, own)) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def encoder_of(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file from `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _piece_ids(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    found = [ids for at in range(0, len(texts), AT_ONCE) for ids in encoder.encode(texts[at:at + AT_ONCE].to_pylist())]
    ends = np.cumsum([0] + [len(ids or b"") // 4 for ids in found]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(ids or b"" for ids in found), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([ids is None for ids in found], pa.bool_()))


def _texts(encoder: PieceEncoder, ids: pa.ListArray) -> pa.Array:
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([encoder.decode(values[a:b]) if valid else None for a, b, valid in
                     zip(ends[:-1], ends[1:], ids.is_valid().to_pylist(), strict=True)], pa.string())


def encoded(text: Column, model: bytes) -> Column:
    """struct(token_ids, lossless): a text's piece ids, and whether decoding gives it back.

    An empty text has no ids and a null one null.  Both come from one Python step, since with two
    every task would hold two Python workers.
    """
    @F.arrow_udf("struct<token_ids:array<int>,lossless:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model)
        for batch in freed(batches):
            ids = _piece_ids(encoder, batch)
            same = pc.fill_null(pc.equal(_texts(encoder, ids), batch.cast(pa.string())), True)
            yield pa.StructArray.from_arrays([ids, same], names=["token_ids", "lossless"])

    return encode(text)


def decoded(token_ids: Column, model: bytes) -> Column:
    """The text of piece ids; null for null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model)
        for batch in freed(batches):
            yield _texts(encoder, batch)

    return decode(token_ids)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per document: doc_id, token_ids, n_tokens, and whether decoding gives the text back.

    A text that itself holds the model's sign for a blank isn't given back exactly.  A null text has
    null ids.  Repeated rows are encoded each.
    """
    return (docs.select("doc_id", encoded(F.col("text"), model).alias("done"))
            .select("doc_id", "done.token_ids", F.size("done.token_ids").alias("n_tokens"), "done.lossless"))


def encode_documents(spark, root: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_texts(read_table(spark, root, "documents"), read_model())
