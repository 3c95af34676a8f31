"""Test that splitting out unique-key rows never classifies a duplicate as unique."""

from collections import Counter

import pytest

from starwright.operators import repeats


@pytest.mark.parametrize(
    ("n_copies", "filter_bytes", "least_single"),
    [(0, 1 << 20, 10_000), (500, 1 << 20, 9000), (500, 256, 5000), (5000, 256, 0)],
)
def test_all_duplicates_are_candidates_regardless_of_filter_saturation(
    spread_out, monkeypatch, n_copies, filter_bytes, least_single
):
    monkeypatch.setattr(repeats, "MAX_FILTER_BYTES", filter_bytes)
    df = spread_out.range(10_000 + n_copies).selectExpr(
        "id", "string(nullif(id % 10000, 0)) key"
    )
    unique, candidates = (
        part.collect() for part in repeats.split_duplicate_candidates(df, "key")
    )
    assert sorted(unique + candidates) == df.collect()
    key_counts = Counter(row.key for row in unique + candidates)
    assert all(key_counts[row.key] == 1 for row in unique)
    assert len(unique) >= least_single
