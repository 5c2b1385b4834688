"""Encode texts into the tokens of a byte-level BPE vocabulary, and decode them.

A text is first split into words with their leading blank, numbers, signs, white space and English
endings like 's.  No regular expression runs over the text.  Every character gets a kind from a table,
and a kind is a function from the state before the character to the state after it.  Such functions can
be composed in any grouping, so one array scan finds the state at every character of a whole batch, and
the states tell where a word starts.  The few functions that composing can give are numbered in advance.

Words are merged pair by pair, once each: a task remembers the tokens of the words it has seen.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import freed
from tidemark.sources.tables import read_table

#: What the last character was, for the next one.  After FRESH every character starts a word.
WORD, NUMBER, SIGNS, BLANK, SPACE, QUOTE, PAIR, FRESH = range(8)
#: Kinds of characters.  SHORT is one of s, t, m, d; LONG is r or v before e, or l before l.
#: INNER white space has more white space or the text's end behind it; OUTER white space hasn't.
SIGN, LETTER, DIGIT, INNER, OUTER, OUTER_BLANK, APOSTROPHE, SHORT, LONG = range(9)
KINDS = 9

#: States in which a character of this kind belongs to the word before it.
JOINS = {LETTER: {WORD, BLANK, PAIR}, SHORT: {WORD, BLANK, PAIR, QUOTE}, LONG: {WORD, BLANK, PAIR, QUOTE},
         DIGIT: {NUMBER, BLANK}, SIGN: {SIGNS, BLANK, QUOTE}, APOSTROPHE: {SIGNS, BLANK, QUOTE},
         INNER: {SPACE}, OUTER: set(), OUTER_BLANK: set()}

#: Characters of one scan block, and of the texts encoded together.
BLOCK, AT_ONCE = 256, 1_000_000
#: Bytes of words that a task remembers; with more, it forgets them all before the next texts.
REMEMBERED = 80_000_000
#: Words of more bytes than this are merged by a heap.
SHORT_WORD = 64
#: The rank of a pair that is no token.
NO_TOKEN = 1 << 32


def _next_state(kind: int, state: int) -> int:
    if kind in (LETTER, SHORT, LONG):
        ending = state == PAIR or (state == QUOTE and kind == SHORT)
        return FRESH if ending else PAIR if state == QUOTE and kind == LONG else WORD
    if kind == APOSTROPHE:
        return SIGNS if state in JOINS[APOSTROPHE] else QUOTE
    return {DIGIT: NUMBER, SIGN: SIGNS, INNER: SPACE, OUTER: FRESH, OUTER_BLANK: BLANK}[kind]


def _numbered_functions() -> tuple[np.ndarray, np.ndarray]:
    """All state functions that characters can compose to, and the number of each composition.

    The first KINDS functions belong to the kinds, the next KINDS to the same kinds at a text's start.
    """
    alone = [tuple(_next_state(kind, state) for state in range(8)) for kind in range(KINDS)]
    first = [(step[FRESH],) * 8 for step in alone]
    functions = [*alone, *first]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read
        for g in (*alone, *first):
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    table = [[number[tuple(g[s] for s in f)] for g in functions] for f in functions]
    return np.array(functions, np.uint8), np.array(table, np.uint16)


FUNCTIONS, COMPOSED = _numbered_functions()
_CONTINUES = np.array([[state in JOINS[kind] for state in range(8)] for kind in range(KINDS)])


def _scan(steps: np.ndarray) -> np.ndarray:
    """The composition of all functions up to and including each place."""
    if len(steps) <= BLOCK:
        out = np.empty_like(steps)
        for i, step in enumerate(steps.tolist()):
            out[i] = step if i == 0 else COMPOSED[out[i - 1], step]
        return out
    rows = -(-len(steps) // BLOCK)
    padded = np.zeros(rows * BLOCK, np.uint16)
    padded[:len(steps)] = steps
    columns = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    for i in range(1, BLOCK):
        columns[i] = COMPOSED[columns[i - 1], columns[i]]
    before = _scan(columns[-1])[:-1]
    columns[:, 1:] = COMPOSED[before, columns[:, 1:]]
    return columns.T.ravel()[:len(steps)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, white space as INNER.

    Letters, numbers and white space are those of the tokenizer library's own Unicode version: asked
    once for each class, it gives back exactly the characters in it.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", INNER)):
        own = tiktoken.Encoding("kinds", pat_str=pattern, special_tokens={},
                                mergeable_ranks={bytes([b]): b for b in range(256)})
        kinds[_codes(bytes(own.encode_ordinary(every)))] = kind
    kinds[[ord(c) for c in "stmd"]] = SHORT
    kinds[ord("'")] = APOSTROPHE
    return kinds


def _codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


def word_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which characters start a word.  `firsts` are the places where the texts start."""
    kinds = character_kinds()[codes]
    opens = np.zeros(len(codes) + 1, bool)
    opens[firsts] = opens[-1] = True
    ends, first = opens[1:], opens[:-1]
    following = np.append(codes[1:], 0)
    space = kinds == INNER
    last = space & ~ends & ~np.append(space[1:], False)
    kinds[last] = np.where(codes[last] == ord(" "), OUTER_BLANK, OUTER)
    for letters, then in (("rv", "e"), ("l", "l")):
        for letter in letters:
            kinds[(codes == ord(letter)) & (following == ord(then)) & ~ends] = LONG
    reached = _scan(kinds.astype(np.uint16) + np.where(first, KINDS, 0).astype(np.uint16))
    before = np.full(len(codes), FRESH, np.uint8)
    before[1:] = FUNCTIONS[reached[:-1], FRESH]
    return first | ~_CONTINUES[kinds, before]


class ByteEncoder(dict[bytes, bytes]):
    """Token ids of a vocabulary's words as packed 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.held = 0
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            sizes[i] = len(token)
        self.sizes, self.places = sizes, np.cumsum(sizes) - sizes
        self.letters = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def __missing__(self, word: bytes) -> bytes:
        if word in self.ranks:
            parts = [word]
        else:
            parts = self.merge(word) if len(word) <= SHORT_WORD else self.merge_long(word)
        ids = pack(f"<{len(parts)}I", *map(self.ranks.__getitem__, parts))
        self.held += len(word) + len(ids) + 200
        self[word] = ids
        return ids

    def merge(self, word: bytes) -> list[bytes]:
        """Join the neighbours of the lowest rank, the leftmost first, until no pair is a token."""
        rank = self.ranks.get
        cuts = list(range(len(word) + 1))
        pairs = [rank(word[i:i + 2], NO_TOKEN) for i in range(len(word) - 1)]
        while pairs and (best := min(pairs)) < NO_TOKEN:
            i = pairs.index(best)
            del pairs[i], cuts[i + 1]
            if i < len(pairs):
                pairs[i] = rank(word[cuts[i]:cuts[i + 2]], NO_TOKEN)
            if i:
                pairs[i - 1] = rank(word[cuts[i - 1]:cuts[i + 1]], NO_TOKEN)
        return [word[a:b] for a, b in pairwise(cuts)]

    def merge_long(self, word: bytes) -> list[bytes]:
        """The same with a heap of possible joins, so that n bytes take n log n steps instead of n squared."""
        n, ranks = len(word), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each byte
        waiting = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapify(waiting)

        def offer(start: int, end: int) -> None:
            if (joined := word[start:end]) in ranks:
                heappush(waiting, (ranks[joined], start, end))

        while waiting:
            _, start, end = heappop(waiting)
            middle = after[start]
            if not start < middle < n or after[middle] != end:
                continue  # one of the two parts has been joined to another since
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
                offer(start, after[end])
            if start:
                offer(before[start], end)
        starts = [i for i in range(n) if after[i] > 0]
        return [word[i:after[i]] for i in starts]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text."""
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        data = b"".join(texts)
        if not data:
            return [b""] * len(texts)
        codes = _codes(data)
        widths = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
        places = np.cumsum(widths) - widths
        bounds = np.cumsum([0, *map(len, texts)])
        firsts = np.searchsorted(places, bounds[:-1][np.diff(bounds) > 0])
        starts = places[word_starts(codes, firsts)]
        cuts = [*starts.tolist(), len(data)]
        words = [self[data[a:b]] for a, b in pairwise(cuts)]
        own = np.searchsorted(starts, bounds).tolist()
        return [b"".join(words[a:b]) for a, b in pairwise(own)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte of the text at which each token starts."""
        sizes = self.sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of tokens, each put at its offset from the first one's."""
        sizes = self.sizes[ids]
        shift = np.repeat(self.places[ids] - (offsets - offsets[:1]), sizes)
        return self.letters[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def encoder_of(vocabulary: bytes) -> ByteEncoder:
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A file of tokens and ranks from `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as bytes, a null as an empty one, a bounded number of bytes or one text at a time."""
    group, held = [], 0
    for text in texts.cast(pa.binary()):
        value = text.as_py() or b""
        if group and held + len(value) > AT_ONCE:
            yield group
            group, held = [], 0
        group.append(value)
        held += len(value)
    yield group


def encoded(text: Column, vocabulary: bytes) -> Column:
    """struct(token_ids, offsets, decoded) of a text.  A null text counts as empty.

    `token_ids` and `offsets` are packed little-endian 32-bit integers, as readers of training data map
    them into memory.  A token's offset is the byte of the text where it starts, so
    a part of the tokens can be traced to its place.  `decoded` are the bytes that the ids stand for.
    """
    @F.arrow_udf("struct<token_ids:binary,offsets:binary,decoded:binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary)
        for batch in freed(batches):
            rows = []
            for group in _groups(batch):
                for packed in encoder.encode(group):
                    ids = np.frombuffer(packed, "<u4")
                    offsets = encoder.offsets(ids)
                    rows.append((packed, offsets.astype("<u4").tobytes(), encoder.decode(ids, offsets)))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in range(3)],
                                             names=["token_ids", "offsets", "decoded"])

    return encode(text)


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per document: doc_id, n_tokens, token_ids, offsets and decoded, see `encoded`.

    Null and empty texts have no tokens.  Repeated rows are encoded each; other columns are ignored.
    """
    return (docs.select("doc_id", encoded(F.col("text"), vocabulary).alias("done"))
            .select("doc_id", (F.octet_length("done.token_ids") / 4).cast("bigint").alias("n_tokens"), "done.*"))


def encode_documents(spark, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    done = encode_texts(read_table(spark, root, "documents"), read_vocabulary())
    return done.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
