"""Tests that source search prunes duplicates of common text without missing a source.

All text is synthetic.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import companions, hidden_sources
from starwright.llm.passage_matching import Excerpts, match_passages
from starwright.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, replace_words, generate_text

NUM_COPIES = 400
OPENING = generate_text(1, 30)
CLOSING = generate_text(2, 30)
ARTICLE = generate_text(3, 90)
EDITED_ARTICLE = replace_words(ARTICLE, [7, 8], "")
TEXTS = [
    *(f"{OPENING} {generate_text(1000 + i, 22)}" for i in range(NUM_COPIES)),
    *(f"{generate_text(2000 + i, 22)} {CLOSING}" for i in range(NUM_COPIES)),
    *(replace_words(ARTICLE, [70], str(i)) for i in range(NUM_COPIES)),
    " ".join([*EDITED_ARTICLE.split()[:40], generate_text(4, 12)]),
    EDITED_ARTICLE,
    f"{OPENING} first {CLOSING}",
    f"{OPENING} second {CLOSING}",
]
VARIANT, BOTH_NOTICES, NEAR_COPY = range(len(TEXTS))[-3:]


@pytest.fixture(scope="module")
def searched(spark) -> tuple[list, Counter]:
    """Return the sorted result rows and the number of sources compared with each document."""
    comparison_counts = Counter()
    original_with_excerpts = hidden_sources._with_excerpts

    def count_comparisons(candidates_df, segments_df):
        pairs = candidates_df.select("id", "source_id").distinct().collect()
        comparison_counts.update(pair.id for pair in pairs)
        return original_with_excerpts(candidates_df, segments_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hidden_sources, "_with_excerpts", count_comparisons)
        rows = remove_repeated_passages(
            create_documents_df(spark, enumerate(TEXTS))
        ).collect()
    return sorted(rows), comparison_counts


@pytest.mark.parametrize("doc_id", [VARIANT, BOTH_NOTICES])
def test_prunes_candidate_sources_for_unmatched_words(searched, doc_id):
    rows, comparison_counts = searched
    assert rows[doc_id].deduplicated_text.split()[:9] == TEXTS[doc_id].split()[:9]
    assert 0 < comparison_counts[doc_id] < NUM_COPIES // 4


def test_finds_single_source_among_boilerplate_duplicates(searched):
    rows, _ = searched
    assert rows[NEAR_COPY].passages == [(0, len(TEXTS[NEAR_COPY]), BOTH_NOTICES)]
    repeats = brute_force.find_near_repeats(list(enumerate(TEXTS)), 50, 80)
    for row in rows:
        assert repeats[row.doc_id] <= brute_force.word_indices_in_spans(
            row.text, row.passages
        )


@pytest.mark.parametrize(
    ("size", "min_words", "percent"),
    [(5, 50, 80), (5, 50, 100), (3, 20, 50), (2, 12, 20), (5, 5, 80)],
)
def test_passage_covering_unmatched_word_has_companion_for_each_probe(
    size, min_words, percent
):
    rng = np.random.default_rng(1)
    text = " ".join(map(str, range(200)))
    num_checked = 0
    target = Excerpts(pa.array([text]), size, min_words)
    starts = target.starts(size)
    for _ in range(300):
        edited_text = replace_words(
            text, rng.integers(200, size=rng.integers(400 // min_words)), ""
        )
        source = Excerpts(pa.array([edited_text]), size, min_words)
        shared_starts = starts[target.shingles[starts] == source.shingles[starts]]
        usable_mask = np.isin(
            np.arange(200), np.append(shared_starts, rng.choice(starts, 100))
        )
        unmatched_indices = np.unique(rng.integers(200, size=rng.integers(1, 20)))
        shared_hashes = set(target.shingles[shared_starts].view(np.int64).tolist())
        for first, last in match_passages(target, source, percent)[0][:2].T:
            if ((first <= unmatched_indices) & (unmatched_indices < last + size)).any():
                probes = shared_starts[
                    (first <= shared_starts) & (shared_starts <= last)
                ]
                probe_companions = companions.find_probe_companions(
                    target,
                    probes,
                    unmatched_indices,
                    usable_mask,
                    target.slack(percent),
                )
                assert all(
                    shared_hashes.intersection(hashes)
                    for hashes in probe_companions.to_pylist()
                )
                num_checked += 1
    assert num_checked > 100


def test_posting_companions_do_not_cross_text_boundaries(monkeypatch):
    monkeypatch.setattr(companions, "_PLACES_AT_ONCE", 2)
    excerpts = Excerpts(pa.array([OPENING, "la " * 30, CLOSING]), 5, 50)
    postings = np.array([25, 30, 60])
    hash_filter = np.array([2**64 - 1], np.uint64)
    pairs = [
        pair
        for batch in companions.find_posting_companions(excerpts, postings, hash_filter)
        for pair in zip(*batch)
    ]
    shingles_by_text = excerpts.shingles.view(np.int64).reshape(3, 30)[:, :26]
    assert sorted(pairs) == [
        (row, shingle)
        for row in range(3)
        for shingle in np.unique(shingles_by_text[row])
    ]
