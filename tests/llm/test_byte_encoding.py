"""Byte-level tokens, against the tokenizer library itself."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.frames import documents
from tidemark.llm import byte_encoding

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  two  blanks ", "it's we'll they're 'sabc 'lll 'rex ''s '", "\n\n a\t\tb 　x\x1c\x85", "日本 😀! ²½", "don't  'd've",
       "\U0001e5f1 ꟍ", "x" * 3000, "ab" * 40_000, " " * 5000, "'" * 300, "a\0b"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_encoding.read_vocabulary(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks=byte_encoding.encoder_of(vocabulary).ranks)


def test_tokens_equal_the_librarys(vocabulary, library):
    rng = random.Random(12)
    texts = ODD + ["".join(rng.choice("stmdrevlab'' \n\t  19!?é日😀\x1c²") for _ in range(rng.randrange(80))) for _ in range(5000)]
    encoder = byte_encoding.encoder_of(vocabulary)
    ids = [np.frombuffer(x, "<u4") for x in encoder.encode([t.encode() for t in texts])]
    assert [x.tolist() for x in ids] == library.encode_ordinary_batch(texts)
    assert all(encoder.decode(x, encoder.offsets(x)) == t.encode() for x, t in zip(ids, texts, strict=True))


def test_both_ways_of_merging_agree(vocabulary):
    rng, encoder = random.Random(3), byte_encoding.encoder_of(vocabulary)
    for _ in range(2000):
        word = bytes(rng.choice(b"aabehinrst\xc3\xa9") for _ in range(rng.randrange(1, 60)))
        assert encoder.merge(word) == encoder.merge_long(word)


def test_offsets_lead_to_the_tokens_place(vocabulary):
    encoder, text = byte_encoding.encoder_of(vocabulary), "Ein längerer Satz, in dem man etwas sucht.".encode()
    ids = np.frombuffer(encoder.encode([text])[0], "<u4")
    offsets = encoder.offsets(ids)
    assert encoder.decode(ids[3:7], offsets[3:7]) == text[offsets[3]:offsets[7]]


def test_encoding_documents(spark, vocabulary, library):
    texts = [None, *ODD, *ODD]
    rows = {r.doc_id: r for r in byte_encoding.encode_texts(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert (rows[i].n_tokens, bytes(rows[i].token_ids)) == (len(ids), ids.tobytes())
        assert hashlib.sha256(rows[i].decoded).digest() == hashlib.sha256((text or "").encode()).digest()
    assert byte_encoding.encode_texts(documents(spark, []), vocabulary).count() == 0
