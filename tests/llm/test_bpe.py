"""The prefix encoder against the tiktoken library and plain merging."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from connlens.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")

# Made-up texts: contractions, scripts, white space of several kinds, marks and long runs.
TEXTS = [
    "It's the end, isn't it?  12 cats\n\n\tand more   ",
    "Größe, été, niño, 日本語 и русский 😀😀 \x1c\x85²Ⅷé",
    "a" * 5000 + " " * 300 + "!" * 700,
    "",
    None,
    "x",
]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as lines:
        return bpe.read_ranks(lines.readlines())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encodes_as_the_library(ranks, library):
    encoder = bpe.TextEncoder(ranks)
    rnd = random.Random(7)
    mixed = ["".join(rnd.choice("abceghinté ñß\n  !$日12'sd😀") for _ in range(rnd.randint(1, 60))) for _ in range(2000)]
    for text in [x for x in TEXTS if x] + mixed:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_appends_and_edits_keep_the_encoding(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    rnd = random.Random(3)
    for _ in range(200):
        data = bytes(rnd.choice(b"theingon ") for _ in range(rnd.randint(1, 30)))
        encoder = bpe.PrefixEncoder(vocabulary, data)
        for _ in range(3):
            if rnd.random() < 0.5:
                encoder.append(bytes(rnd.choice(b"therion") for _ in range(3)))
            else:
                a = rnd.randint(0, len(encoder.data))
                encoder.replace(a, min(len(encoder.data), a + 2), b"at")
            assert [vocabulary.tokens[x] for x in encoder.tokens()] == vocabulary.merged(encoder.data)


def test_digests_per_row(spark, library):
    rows = [(i, x, "clash") for i, x in enumerate(TEXTS)] + [(0, TEXTS[0], None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((tuple(r) for r in bpe.token_digests(docs, RANKS).collect()), key=repr)
    expected = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        sha = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((i, len(ids), sha, hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(expected, key=repr)
    assert bpe.encode_texts(docs.limit(0), RANKS).collect() == []
