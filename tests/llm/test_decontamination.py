"""Tests for benchmark decontamination using Wu-Manber search over word windows."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.decontamination import BenchmarkIndex, mark_contamination
from starwright.llm.words import WordBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

TEXTS = st.lists(
    st.sampled_from(["a", "B", "b,", "é", "É", "-", "c_a"]), max_size=40
).map(" ".join)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(TEXTS, max_size=4),
    st.lists(st.none() | TEXTS, max_size=8),
    st.integers(1, 7),
)
def test_search_matches_brute_force(items, texts, window):
    ids = [str(i) for i in range(len(items))]
    hits = (
        BenchmarkIndex(ids, items, window)
        .hits(pa.array(texts, pa.string()))
        .to_pylist()
    )
    expected = [
        brute_force.measure_contamination(text, [*zip(ids, items)], window)
        for text in texts
    ]
    assert [(hit["n_words"], hit["n_hit"], hit["item_ids"]) for hit in hits] == expected


def test_search_skips_most_positions_without_missing_matches():
    item = generate_text(0, 13)
    texts = pa.array([f"{generate_text(seed, seed)} {item}" for seed in range(1, 200)])
    index = BenchmarkIndex(["0"], [item], 13)
    assert index.hits(texts).field("n_hit").to_pylist() == [13] * len(texts)
    assert len(index.searches[0].stops(WordBatch(texts))) < 2 * len(texts)


def test_finds_all_item_windows_in_same_bucket():
    windows = [f"{generate_text(0, 10)} x{n} y{n} z{n}" for n in range(1000)]
    index = BenchmarkIndex(["0"], [" ".join(windows)], 13)
    assert index.hits(pa.array(windows)).field("n_hit").to_pylist() == [13] * len(
        windows
    )


def test_deduplicates_windows_within_and_across_items():
    assert (
        len(BenchmarkIndex(["0"], ["again and " * 500], 13).searches[0].patterns) == 2
    )

    ids = [str(i) for i in range(500)]
    texts = pa.array([generate_text(0, 13)])
    index = BenchmarkIndex(
        ids, [f"{generate_text(0, 13)} {item_id}" for item_id in ids], 13
    )
    assert len(list(index.searches[0].occurrences(WordBatch(texts)))) == 1
    assert index.hits(texts).field("item_ids").to_pylist() == [sorted(ids)]


BENCHMARK_ITEMS = [
    (10, generate_text(1, 30)),
    (9, generate_text(1, 13)),
    (9, generate_text(1, 13)),
    (3, "Zwei Wörter!"),
    (None, "nameless"),
    (4, None),
    (5, "..."),
]
DOCS = [
    (1, None),
    (2, ""),
    (3, "😀 ZWEI, Wörter; nameless"),
    (None, generate_text(1, 20)),
    *[(4, f"{generate_text(1, 13)} {generate_text(2, 247)}")] * 2,
    (5, f"{generate_text(1, 13)} {generate_text(2, 248)}"),
    (6, " ".join(words(1, 12))),
    (7, f"{generate_text(3, 60_000)} {generate_text(1, 30)}"),
]


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 200])
def test_marks_edge_case_rows_with_and_without_benchmark_sharding(
    spark, max_shard_bytes
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, DOCS), "n_hit", "hits"
    )
    benchmark_df = table(spark, BENCHMARK_ITEMS, item_id="int64", text="string")
    rows = mark_contamination(
        docs_df, benchmark_df, max_shard_bytes=max_shard_bytes
    ).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(DOCS)
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
        ) == brute_force.measure_contamination(row.text, BENCHMARK_ITEMS)
        assert row.hits == row["a.b"] == "mine"
    assert {row.doc_id for row in rows if row.contaminated} == {3, None, 4}
    assert next(row.hit_spans for row in rows if row.doc_id == 3) == [(1, 4, 2, 24)]


def test_handles_empty_inputs(spark):
    benchmark_df, empty_df = (
        table(spark, rows, item_id="int64", text="string")
        for rows in (BENCHMARK_ITEMS, [])
    )
    assert (
        mark_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert (
        not mark_contamination(create_documents_df(spark, [(1, "a b")]), empty_df)
        .first()
        .contaminated
    )
