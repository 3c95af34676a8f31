"""Tests for similarity sketches, and for near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import similarity_sketch
from starwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def test_sketches_fill_all_bins_and_are_independent_of_other_sets():
    counts = np.array([1, 0, 3, 5000])
    elements = np.random.default_rng(1).integers(
        2**63, size=counts.sum(), dtype=np.uint64
    )
    sketches = similarity_sketch.compute_sketches(elements, counts, 192)
    assert (sketches == similarity_sketch.EMPTY_BIN).sum(axis=1).tolist() == [
        0,
        192,
        0,
        0,
    ]
    assert (
        similarity_sketch.compute_sketches(elements[3:0:-1], counts[2:3], 192)
        == sketches[2]
    ).all()


@pytest.mark.parametrize("size", [3, 30, 900])
def test_jaccard_estimate_is_as_accurate_as_independent_minhashes(size):
    num_pairs, num_bins = 300, 128
    elements = np.random.default_rng(size).integers(
        2**63, size=(num_pairs, size * 4 // 3), dtype=np.uint64
    )
    left, right = (
        similarity_sketch.compute_sketches(
            sets.ravel(), np.full(num_pairs, size), num_bins
        )
        for sets in (elements[:, :size], elements[:, -size:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 1.2 * 0.25 / num_bins


def make_complex_cluster_rows() -> list[tuple]:
    """Build a large cluster, outliers linked only to each other, a chain, and edge-case rows."""
    rng = random.Random(1)
    template = generate_text(1, 150)
    chain = generate_text(2, 400).split()
    texts = [template] * 40
    texts += [
        replace_words(template, rng.sample(range(150), rng.randint(1, 4)), str(n))
        for n in range(150)
    ]
    texts += [
        replace_words(template, rng.sample(range(0, 150, 12), rng.randint(2, 5)), "")
        for _ in range(150)
    ]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 240, 10)]
    at_threshold = [generate_text(3, 104), generate_text(3, 89)]
    below_threshold = [generate_text(4, 104), generate_text(4, 88)]
    short_texts = ["Ab c", "ab\tC\n", "ab c d", "É", "é", " ", " ", "", None, None]
    texts += [
        *at_threshold,
        *below_threshold,
        *short_texts,
        generate_text(5, 30_000),
        generate_text(5, 29_000),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[0],
        (None, template),
        (None, generate_text(6, 50)),
        (7, generate_text(7, 50)),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(85), SimilarityConfig(80, links_per_task=150)]
)
def test_groups_match_brute_force(spark, similarity):
    rows = make_complex_cluster_rows()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "node", "digest", "n_shingles", "kept"
    )
    report_df = group_near_duplicates(docs_df, similarity)
    expected = brute_force.near_duplicate_report(rows, similarity.percent)
    assert row_multiset(report_df, *report_df.columns) == expected


def test_groups_are_exact_when_all_documents_share_one_bucket(spark):
    class SingleBucketConfig(SimilarityConfig):
        def sketches(self, texts):
            original = super().sketches(texts)
            return pa.array(
                [row | {"buckets": [0]} for row in original.to_pylist()], original.type
            )

    rows = make_complex_cluster_rows()
    report_df = group_near_duplicates(
        create_documents_df(spark, rows), SingleBucketConfig(85)
    )
    assert row_multiset(
        report_df, *report_df.columns
    ) == brute_force.near_duplicate_report(rows, 85)


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, [9], "")),
        (None, text),
        (2, other_text),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), "digest", "component"
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "digest", "component", "a.b"]
    assert row_multiset(deduplicated_df, "doc_id", "text") == {
        (1, text): 1,
        (2, other_text): 1,
        (3, None): 1,
    }
