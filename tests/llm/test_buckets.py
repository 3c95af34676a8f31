"""Tests for record packing and bucketing against plain Python references.

Positions and hashes are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import buckets, spans, tasks
from starwright.llm.buckets import DOC_KEY_FIELDS, Buckets
from starwright.llm.repeated_passages import remove_repeated_passages
from starwright.llm.shared_windows import POSITION_FIELDS, WINDOW_DTYPE
from tests.llm.corpus import create_documents_df, generate_text


def windows(count: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    columns = {name: rng.integers(0, 300, count) for name in WINDOW_DTYPE.names}
    columns |= {
        "id": rng.integers(-20, 20, count) << 58,
        "variant": rng.integers(-1, 1, count),
    }
    columns["end"] = columns["start"] + rng.integers(1, 40, count)
    columns["min_hash"][::3] = -7
    return buckets.to_records(WINDOW_DTYPE, columns)


def test_removes_long_duplicates_without_writing_a_row_per_window(spark, monkeypatch):
    row_counts, original_write = [], tasks.write_table

    def write_and_count(df, path):
        original_write(df, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(tasks, "write_table", write_and_count)
    text = generate_text(1, 50_000)
    result = sorted(
        remove_repeated_passages(
            create_documents_df(spark, [(1, text), (2, text)])
        ).collect()
    )
    assert [row.n_removed_words for row in result] == [0, 50_000]
    assert sum(row_counts) < 2000


def test_each_bucket_receives_earliest_position_per_hash(spark):
    partitioner, records = Buckets(5), windows(900)
    earliest_by_hash = {
        row["min_hash"]: row
        for row in np.sort(records, order=list(POSITION_FIELDS))[::-1]
    }
    packed_df = spark.createDataFrame(
        pa.table(partitioner.by_document(records), buckets.PACKED_SCHEMA)
    )
    lookup = partitioner.earliest(
        packed_df, WINDOW_DTYPE, ["min_hash"], POSITION_FIELDS
    ).toArrow()
    assert (
        buckets.unpack_records(lookup, WINDOW_DTYPE)["min_hash"] == -7
    ).sum() == partitioner.count - 1
    for bucket_id in range(partitioner.count):
        bucket_records = records[partitioner.of(records) == bucket_id]
        bucket_lookup = lookup.filter(lookup["part"].to_numpy() == bucket_id)
        actual = buckets.lookup_earliest(
            bucket_records, bucket_lookup, ["min_hash"], POSITION_FIELDS
        )
        assert actual.tolist() == [
            earliest_by_hash[value].item() for value in bucket_records["min_hash"]
        ]


def test_spark_rows_and_numpy_records_map_to_same_buckets(spark):
    partitioner, records = Buckets(16), windows(200)
    df = spark.createDataFrame(
        pa.table({name: records[name].copy() for name in DOC_KEY_FIELDS})
    )
    assert [
        part for (part,) in df.select(partitioner.of_row()).collect()
    ] == partitioner.of(records).tolist()
    assert len(set(partitioner.of(records))) > 12


@pytest.mark.parametrize("count", [0, 1, 500])
def test_distinct_handles_hash_collisions(monkeypatch, count):
    monkeypatch.setattr(buckets, "mix", lambda values: values % np.uint64(3))
    records = windows(count)
    keys = list(DOC_KEY_FIELDS)
    actual = buckets.distinct(records, keys)[keys].tolist()
    assert sorted(actual) == sorted(set(records[keys].tolist()))


@pytest.mark.parametrize("count", [0, 1, 600])
def test_merges_spans_and_checks_containment_per_document(count):
    span_records = windows(count)
    records = windows(400, seed=2)
    fields = [*DOC_KEY_FIELDS, "start", "end"]
    span_rows = span_records[fields].tolist()
    expected = [
        (*doc_key, *span)
        for doc_key in sorted({row[:2] for row in span_rows})
        for span in spans.merged(row[2:] for row in span_rows if row[:2] == doc_key)
    ]
    merged = buckets.merge_spans(
        {name: span_records[name] for name in DOC_KEY_FIELDS},
        span_records["start"],
        span_records["end"],
    )
    assert [*zip(*(merged[name] for name in fields))] == expected
    assert buckets.is_within_spans(records, pa.table(merged)).tolist() == [
        any(
            span[:2] == row[:2] and span[2] <= row[2] and row[3] <= span[3]
            for span in expected
        )
        for row in records[fields].tolist()
    ]
