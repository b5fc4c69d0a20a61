"""Encoding against the tiktoken library, with small leaves so that every join is exercised."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from repdesk.llm import byte_pairs as bp

RANKS = bp.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bp.RANK_FILE))
PUBLIC = tiktoken.Encoding("own", pat_str=bp.PATTERN, mergeable_ranks=RANKS, special_tokens={})
CODER = bp.BytePairs(RANKS)
TEXTS = st.text(st.sampled_from("aeinrstABé字1२½'’lrvemd  \n\t\r  .,!|😀́\x1c\x85"), max_size=80)


@pytest.fixture()
def small_leaves(monkeypatch):
    monkeypatch.setattr(bp, "LEAF_CHARS", 4)
    monkeypatch.setattr(bp, "LEAF_BYTES", 2)


@settings(max_examples=1500, deadline=None)
@given(TEXTS | st.text(max_size=60))
def test_joins_equal_public_encoder(text):
    coder = CODER
    for bp.LEAF_CHARS, bp.LEAF_BYTES, bp.LEAF_TOKENS in ((4, 2, 3), (1, 1, 1), (2048, 24, 65_536)):
        coder.pieces.clear()
        ids = list(coder.encode(text))
        assert ids == PUBLIC.encode_ordinary(text)
        assert coder.decode(pa.array(ids, pa.int32())) == text.encode()


def test_every_token_is_its_own_encoding():
    assert all(CODER.merge(token) == [rank] for token, rank in RANKS.items())


@pytest.mark.parametrize("text", ["x" * 5_001, "ab" * 3_000, " " * 4_097 + "a", "a b" + " " * 9_000 + "c d" * 2_000, "word " * 900 + "x" * 9_000 + " word" * 900, "1" * 3_000, "!?" * 3_000, "é" * 3_001])
def test_long_pieces(text):
    assert list(bp.BytePairs(RANKS).encode(text)) == PUBLIC.encode_ordinary(text)


def test_long_random_piece(small_leaves):
    rng = random.Random(1)
    text = "".join(rng.choice("etaoinshrdlu") for _ in range(20_000))
    assert list(bp.BytePairs(RANKS).encode(text)) == PUBLIC.encode_ordinary(text)


def test_digests(spark):
    texts = [None, "", "It's  2024,\n\nwe'll see <|endoftext|>", "long text " * 20_000, "same", "same"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, n_tokens int")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    for r in bp.token_digests(df, RANKS).collect():
        text = texts[r.doc_id] or ""
        ids = PUBLIC.encode_ordinary(text)
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))
    assert bp.token_digests(df.limit(0), RANKS).collect() == []
