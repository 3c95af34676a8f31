"""Test compact windows and passage deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.compact_windows import build_compact_windows
from starwright.llm.repeated_passages import find_passages, remove_repeated_passages
from starwright.llm.words import sizes_to_offsets, mix
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words,
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=30), max_size=4), st.integers(1, 8)
)
def test_windows_cover_each_passage_once_with_its_min_hash(texts, length):
    hashes = mix(np.array([token for text in texts for token in text], np.uint64))
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    windows = zip(
        *build_compact_windows(hashes, offsets[:-1], offsets[1:], length), strict=True
    )
    actual = [
        (pos, min_hash)
        for min_hash, first, last in windows
        for pos in range(first, last + 1)
    ]
    starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - length + 1)
    ]
    assert actual == [(pos, hashes[pos : pos + length].min()) for pos in starts]


PASSAGE = generate_text(1, 120)
NOTICE = generate_text(2, 60)


def wrap_with_filler(seed: int, passage: str) -> str:
    return f"😀 {generate_text(1000 + seed, 70)} <{seed} {passage} {seed}> {generate_text(2000 + seed, 70)}"


def make_overlapping_docs() -> list[tuple]:
    """Build documents from overlapping excerpts of one text; the earliest match is often too short."""
    rng = random.Random(3)
    source_words = words(3, 900)

    def sample_excerpt() -> str:
        start = rng.randrange(830)
        return " ".join(source_words[start : start + rng.randint(25, 65)])

    return [
        (doc_id, " ".join(sample_excerpt() for _ in range(3)))
        for doc_id in range(100, 160)
    ]


ROWS = [
    (1, wrap_with_filler(1, PASSAGE)),
    (2, wrap_with_filler(2, PASSAGE.replace("a", "A").replace(" ", "\n"))),
    (3, wrap_with_filler(3, replace_words(PASSAGE, [40, 85], ""))),
    (4, wrap_with_filler(4, generate_text(1, 49))),
    (5, wrap_with_filler(5, generate_text(1, 50))),
    (6, f"{generate_text(6, 80)} {generate_text(6, 80)}"),
    (7, "la " * 500),
    (8, "la " * 300),
    (9, f"{generate_text(9, 40_000)} {PASSAGE}"),
    (10, None),
    (11, ""),
    *((doc_id, wrap_with_filler(doc_id, NOTICE)) for doc_id in range(20, 80)),
    *make_overlapping_docs(),
]
EDGE_CASE_ROWS = [(None, PASSAGE), ROWS[1], ROWS[5], (4, wrap_with_filler(90, NOTICE))]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS), "doc", "start", "passages"
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        ROWS + EDGE_CASE_ROWS
    )
    return {(row.doc_id, row.text): row for row in rows}


def test_removes_duplicates_and_keeps_first_occurrence(results):
    first, duplicate, near_duplicate, _, min_length_duplicate = (
        results[row] for row in ROWS[:5]
    )
    assert (first.deduplicated_text, first.n_repeated_words, first.passages) == (
        first.text,
        120,
        [],
    )
    for row in (duplicate, near_duplicate, min_length_duplicate):
        assert row.deduplicated_text == wrap_with_filler(row.doc_id, "")
        assert [passage.source_id for passage in row.passages] == [1]
    assert results[ROWS[7]].deduplicated_text == " "


def test_removes_all_exact_repeats(results):
    repeats = brute_force.find_exact_repeats(ROWS, 50)
    for doc_id, text in ROWS:
        row = results[doc_id, text]
        removed_indices = brute_force.word_indices_in_spans(text, row.passages)
        assert repeats[doc_id] <= removed_indices
        assert row.n_removed_words == len(removed_indices)


def test_removed_passages_are_mostly_contained_in_source(results):
    texts = dict(ROWS)
    for (doc_id, text), row in results.items():
        for start, end, source_id in row.passages:
            removed_shingles = brute_force.shingles(text[start:end])
            assert source_id < doc_id and len(text[start:end].split()) >= 50
            if source_id != 4:
                assert len(
                    removed_shingles & brute_force.shingles(texts[source_id])
                ) >= 0.8 * len(removed_shingles)


def test_unmatched_rows_are_unchanged(results):
    for row in (
        results[key] for key in (ROWS[3], ROWS[5], ROWS[9], ROWS[10], EDGE_CASE_ROWS[0])
    ):
        assert (row.deduplicated_text, row.n_repeated_words, row.start) == (
            row.text,
            0,
            "mine",
        )


@pytest.mark.parametrize("step", [26, 35, 40])
def test_removes_long_duplicate_with_only_local_similarity(spark, step):
    original = generate_text(11, 10 * step)
    # The edits are synthetic.
    near_duplicate = replace_words(original, range(step - 1, 9 * step, step), "")
    docs_df = create_documents_df(spark, [(1, original), (2, near_duplicate)])
    first, second = sorted(remove_repeated_passages(docs_df).collect())
    assert (first.n_repeated_words, first.n_removed_words) == (10 * step, 0)
    assert (second.n_removed_words, second.deduplicated_text) == (10 * step, "")
    for row in find_passages(docs_df).collect():
        shingles = brute_force.shingles(
            near_duplicate.encode()[row.start : row.end].decode()
        )
        source_shingles = brute_force.shingles(
            original.encode()[row.source_start : row.source_end].decode()
        )
        assert (
            len(shingles) >= 46
            and row.similarity
            == len(shingles & source_shingles) / len(shingles | source_shingles)
            >= 0.8
        )


def make_shadowed_near_duplicates() -> list[tuple]:
    """Build synthetic near-duplicates preceded by partial quotes and less similar variants."""
    rng, texts = random.Random(5), []
    for seed in range(300, 310):
        passage = words(seed, 70)
        full_text = " ".join(passage)
        texts += [
            " ".join(passage[:40]),
            " ".join(passage[30:]),
            full_text,
            replace_words(full_text, [34], ""),
        ]
    for seed in range(310, 320):
        full_text = generate_text(seed, 70)
        joined_variants = f"{replace_words(full_text, [34], 'a')} {replace_words(full_text, [36], 'b')}"
        texts += [
            replace_words(full_text, [10, 25, 45, 60], ""),
            wrap_with_filler(seed, full_text),
            joined_variants,
        ]
    for i in range(150):
        texts.append(
            replace_words(generate_text(320, 100), rng.sample(range(100), 3), str(i))
        )
    return list(enumerate(texts))


def test_earlier_partial_matches_do_not_mask_near_duplicates(spark):
    rows = make_shadowed_near_duplicates()
    repeats = brute_force.find_near_repeats(rows, 50, 80)
    texts = dict(rows)
    results = sorted(
        remove_repeated_passages(create_documents_df(spark, rows)).collect()
    )
    assert [row.n_removed_words for row in results[:40]] == [0, 0, 0, 70] * 10
    assert [row.n_repeated_words for row in results[:40]] == [0, 0, 70, 70] * 10
    for row in results:
        assert repeats[row.doc_id] <= brute_force.word_indices_in_spans(
            row.text, row.passages
        )
        for start, end, source_id in row.passages:
            removed_shingles = brute_force.shingles(row.text[start:end])
            assert source_id < row.doc_id and len(removed_shingles) >= 46
            assert len(
                removed_shingles & brute_force.shingles(texts[source_id])
            ) >= 0.8 * len(removed_shingles)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
