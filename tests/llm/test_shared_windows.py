"""Test window packing and the candidate sweep using synthetic min-hashes."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starwright.llm import shared_windows


def packed(hashes: np.ndarray) -> pa.Table:
    columns = dict.fromkeys(shared_windows.WINDOWS_SCHEMA.names, 0) | {
        "min_hash": hashes
    }
    return pa.Table.from_pydict(
        shared_windows.pack_windows(16, **columns), shared_windows.PACKED_WINDOWS_SCHEMA
    )


def test_finds_shared_windows_in_compact_balanced_partitions_despite_skew():
    hashes = np.random.default_rng(1).integers(-9000, 9000, 9000)
    hashes[::3] = 7
    packed_windows = pa.concat_tables(map(packed, np.split(hashes, [0, 1, 4000])))
    assert len(packed_windows) <= 1 + 2 * 16
    partitions = [
        packed_windows.filter(pc.field("range") == range_id) for range_id in range(16)
    ]
    shared_hashes = [
        shared_windows.filter_shared_windows(partition)["min_hash"]
        for partition in partitions
    ]
    assert Counter(np.concatenate(shared_hashes)) == {
        h: n for h, n in Counter(hashes).items() if n > 1
    }
    assert max(map(len, shared_hashes)) < 500


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 100])
def test_candidates_are_independent_of_batch_boundaries(batch_rows):
    location_fields = "id", "variant", "start", "last_start", "end"
    column_names = [
        *location_fields,
        "function",
        *(f"source_{name}" for name in location_fields),
    ]
    windows = [
        (1, 0, 0, 9, 60, 0, 1, 0, 0, 9, 60),
        (1, 0, 0, 5, 55, 1, 1, 0, 0, 5, 55),
        (3, 0, 20, 29, 80, 0, 1, 0, 0, 9, 60),
        (3, 0, 20, 25, 75, 1, 1, 0, 0, 5, 55),
        (3, 0, 26, 40, 90, 1, 2, 0, 0, 5, 55),
        (4, 0, 26, 40, 90, 1, 1, 0, 0, 5, 55),
    ]
    schema = pa.schema(
        {
            name: pa.int64() if name.endswith("id") else pa.int32()
            for name in column_names
        }
    )
    batches = pa.table(list(map(list, zip(*windows))), schema=schema).to_batches(
        batch_rows
    )
    candidates = [
        (row["doc"]["id"], row["source"], row["start"], row["end"], row["contested"])
        for columns in shared_windows.find_candidates(2, 2, iter(batches))
        for row in pa.Table.from_pydict(
            columns, shared_windows.CANDIDATES_SCHEMA
        ).to_pylist()
    ]
    assert candidates == [
        (3, None, 26, 90, [{"start": 26, "last_start": 29}]),
        (3, {"id": 1, "variant": 0}, 20, 75, [{"start": 20, "last_start": 25}]),
    ]
