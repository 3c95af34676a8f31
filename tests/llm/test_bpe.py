"""Tests for tree-reduction byte-level BPE, using tiktoken as the reference."""

from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import bpe
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    " ",
    "  ",
    "\n",
    "\u3000",
    "\xa0",
    "\x1c",
    "é",
    "1",
    "!",
    "th",
    "中",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@cache
def codecs():
    ranks = brute_force.ranks()
    return bpe.Encoder(ranks), bpe.Decoder(ranks), brute_force.build_tokenizer(ranks)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    encoder, decoder, reference = codecs()
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert decoder.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=5, max_size=70), max_size=6),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = brute_force.build_tokenizer(ranks)
    ids = bpe.Encoder(ranks).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    with patch.multiple(bpe, _SHORT_WINDOW=2, _LONG_WINDOW=2):
        assert bpe.Encoder(ranks).encode(pa.array(texts, pa.string())) == ids


@pytest.mark.parametrize(
    ("head", "period"), [("x", "a"), (" ", "-"), ("b", "ha"), ("1", "0")]
)
def test_periodic_text_with_unstable_boundaries_matches_tiktoken(head, period):
    (encoder, _, reference), text = codecs(), head + period * 10_000
    assert encoder.encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


def test_invalid_utf8_round_trips():
    encoder, decoder, _ = codecs()
    # Intentionally corrupted test data.
    invalid_utf8 = pa.array([b"caf\xc3", b"\xa9 \xff\xfe", b"\xc2 \xa0x"])
    assert decoder.decode(encoder.encode(invalid_utf8)) == invalid_utf8


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        "b" + "a" * 20_001,
        generate_text(1, 40_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    rows = bpe.decode(bpe.encode(docs_df)).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == codecs()[2].encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
    assert bpe.decode(bpe.encode(create_documents_df(spark, []))).collect() == []


def test_unknown_ids_decode_to_null():
    token_ids = pa.array(
        [None, [], [64, 10**6], [-1], [None], [64]], pa.list_(pa.int32())
    )
    assert codecs()[1].decode(token_ids).to_pylist() == [
        b"",
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "short.tiktoken"))
