"""Test packed shingle counts against naive counting, and the shingle membership filter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starwright.llm import shingle_counts
from starwright.llm.words import mix


def test_block_lookup_returns_exact_counts_from_one_row_per_range():
    shingles = mix(np.random.default_rng(1).integers(0, 4000, 6000, np.uint64))
    shingles[::3] = 2**64 - 1
    ids = np.arange(6000) // 100 - 20
    blocks = ids // 20 * 20
    half_blocks = [
        (blocks[offset], shingles[offset : offset + 1000])
        for offset in range(0, 6000, 1000)
    ]
    partial_counts = pa.concat_tables(
        pa.table(
            shingle_counts.count_block_shingles(*half_block, 5),
            shingle_counts.PARTIAL_COUNTS_SCHEMA,
        )
        for half_block in [*half_blocks, (99, shingles[:0])]
    )
    assert len(partial_counts) == 6 * 5

    partitions = (
        partial_counts.filter(pc.field("range") == range_id) for range_id in range(5)
    )
    total_counts = pa.concat_tables(
        pa.table(shingle_counts.add_up(partition), shingle_counts.TOTAL_COUNTS_SCHEMA)
        for partition in partitions
    )
    expected_counts = Counter(shingles)
    first_ids = dict(zip(shingles[::-1], ids[::-1], strict=True))
    for block in np.unique(blocks):
        block_arrays = shingles[blocks == block], ids[blocks == block]
        actual = shingle_counts.look_up(
            *block_arrays, total_counts.filter(pc.field("block") == block)
        )
        assert [*zip(*actual)] == [
            (expected_counts[shingle], first_ids[shingle] < id_)
            for shingle, id_ in zip(*block_arrays)
        ]


def test_rows_with_same_id_are_assigned_to_same_block(spread_out):
    spread_out.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    spread_out.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32")
    df = (
        spread_out.range(100)
        .selectExpr("bigint(sqrt(id)) as id")
        .repartitionByRange(2, "id")
    )
    assignments = shingle_counts.assign_blocks(df).collect()
    ids, blocks = zip(*sorted(set(assignments)), strict=True)
    assert len(assignments) == 100 and ids == tuple(range(10)) and len(set(blocks)) > 2
    assert all(blocks.index(block) == block for block in blocks) and [
        *blocks
    ] == sorted(blocks)


@pytest.mark.parametrize(
    ("size", "share"), [(shingle_counts.MAX_SIEVE_BYTES, 0.05), (64, 1)]
)
def test_shingle_filter_has_no_false_negatives_and_bounded_size(
    spark, monkeypatch, size, share
):
    monkeypatch.setattr(shingle_counts, "MAX_SIEVE_BYTES", size)
    df = spark.range(1000).selectExpr("xxhash64(id) as shingle")
    shingle_filter = shingle_counts.build_shingle_filter(df)
    assert shingle_filter.nbytes <= size
    assert shingle_counts.passes(
        df.toArrow()["shingle"].to_numpy().view(np.uint64), shingle_filter
    ).all()
    assert (
        shingle_counts.passes(
            mix(np.arange(10_000, dtype=np.uint64)), shingle_filter
        ).mean()
        <= share
    )
