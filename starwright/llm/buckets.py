"""Compare document occurrences by hash without shuffling one row per occurrence.

Occurrences (`places`) are NumPy records keyed by document `id` and `variant`. They are packed into
one binary row per target partition for the shuffle. Documents are assigned to buckets, and each
bucket sends one candidate per hash to that hash's partition and receives the result. This
pre-aggregation limits skew: a hot hash reaches its partition only once per bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.words import run_start_mask, mix, slice_bytes

PACKED_SCHEMA = pa.schema({"part": pa.int64(), "records": pa.binary()})
DOC_KEY_FIELDS = "id", "variant"

# Bytes a task handles at a time: either occurrence records, or source text, which yields fewer windows.
_BYTES_PER_BUCKET = 8 << 20
# Prevents bucket skew when all ids share a common factor.
_PRIME = 1_000_003


def to_records(kind: np.dtype, columns: dict | np.ndarray) -> np.ndarray:
    """Build a structured array of dtype `kind` from the matching `columns`."""
    records = np.empty(len(columns["id"]), kind)
    for name in kind.names:
        records[name] = columns[name]
    return records


def pack_records(partition_ids: np.ndarray, records: np.ndarray) -> dict:
    """Serialize records into one `PACKED_SCHEMA` row per target partition."""
    partition_ids, order = np.divmod(
        np.sort(partition_ids * len(partition_ids) + np.arange(len(partition_ids))),
        len(partition_ids),
    )
    partition_starts = np.flatnonzero(run_start_mask(partition_ids))
    byte_offsets = np.append(partition_starts, len(partition_ids)) * records.itemsize
    packed = slice_bytes(records.take(order).view(np.uint8), byte_offsets)
    return {
        "part": partition_ids[partition_starts],
        "records": packed.cast(pa.binary()),
    }


def unpack_records(packed: pa.Table | pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    """Deserialize `PACKED_SCHEMA` rows into a structured array of dtype `kind`."""
    return np.frombuffer(
        b"".join(packed["records"].to_numpy(zero_copy_only=False)), kind
    )


def _group_by_keys(
    records: np.ndarray, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that make equal `keys` adjacent, and a mask of group starts in that order."""
    hashes = np.zeros(len(records), np.uint64)
    columns = [records[name].astype(np.uint64) for name in keys]
    for values in columns:
        hashes = mix(hashes + values)
    order = np.argsort(hashes)
    is_group_start = run_start_mask(*(values[order] for values in columns))
    if not np.array_equal(is_group_start, run_start_mask(hashes[order])):
        order = np.lexsort(columns)
        is_group_start = run_start_mask(*(values[order] for values in columns))
    return order, is_group_start


def distinct(records: np.ndarray, keys: Sequence[str]) -> np.ndarray:
    """Deduplicate records by `keys`."""
    order, is_group_start = _group_by_keys(records, keys)
    return records.take(order[is_group_start])


def select_extreme_per_key(
    records: np.ndarray,
    keys: Sequence[str],
    by: Sequence[str],
    reducer: np.ufunc = np.minimum,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min or max record per key, ordered by `by`, and each input record's group index."""
    order, is_group_start = _group_by_keys(records, keys)
    group_ids = np.empty(len(records), np.int64)
    group_ids[order] = sorted_group_ids = np.cumsum(is_group_start) - 1
    for name in by:
        values = records[name][order]
        is_extreme = (
            values
            == reducer.reduceat(values, np.flatnonzero(is_group_start))[
                sorted_group_ids
            ]
        )
        order = order[is_extreme]
        sorted_group_ids = sorted_group_ids[is_extreme]
        is_group_start = run_start_mask(sorted_group_ids)
        if is_group_start.all():
            break
    return records.take(order[is_group_start]), group_ids


def in_other_document(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return an element-wise mask of where `places` and `others` belong to different documents."""
    return (places["id"] != others["id"]) | (places["variant"] != others["variant"])


def _sort_and_offset_spans(
    keys: Sequence[np.ndarray], starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices by key and start, and offsets that shift each key's spans past earlier keys."""
    order = np.lexsort([starts, *keys[::-1]])
    return order, np.cumsum(run_start_mask(*(key[order] for key in keys))) << 32


def merge_spans(
    keys: dict[str, np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Merge overlapping or adjacent spans per key, returning the `keys`, `start` and `end` columns."""
    order, offsets = _sort_and_offset_spans(list(keys.values()), starts)
    running_max_end = np.maximum.accumulate(ends[order] + offsets)
    is_span_start = starts[order] + offsets > np.append(0, running_max_end)[:-1]
    first_values = {
        name: values[order[is_span_start]]
        for name, values in (keys | {"start": starts}).items()
    }
    return first_values | {
        "end": (running_max_end - offsets)[np.roll(is_span_start, -1)]
    }


def is_within_spans(places: np.ndarray, spans: pa.Table) -> np.ndarray:
    """Return a mask of occurrences fully contained in a single span of their document."""
    *doc_keys, starts, ends = (
        np.concatenate([spans[name].to_numpy(), places[name]])
        for name in (*DOC_KEY_FIELDS, "start", "end")
    )
    order, offsets = _sort_and_offset_spans(doc_keys, starts)
    ends = ends[order] + offsets
    is_contained = np.empty(len(order), bool)
    is_contained[order] = ends <= np.maximum.accumulate(ends * (order < len(spans)))
    return is_contained[len(spans) :]


@dataclass(frozen=True)
class Buckets:
    """A partitioning scheme with `count` document buckets and `count` hash partitions."""

    count: int

    @classmethod
    def for_bytes(cls, spark: SparkSession, size: int) -> "Buckets":
        """Choose a bucket count for `size` bytes of input, with at least two buckets per core."""
        return cls(
            max(size // _BYTES_PER_BUCKET, 2 * spark.sparkContext.defaultParallelism)
        )

    def of_row(self) -> Column:
        """Return a column expression for the bucket of a row's `id` and `variant`."""
        return (
            F.pmod(F.col("id").bitwiseXOR(F.col("variant")), F.lit(_PRIME)) % self.count
        )

    def of(self, places: np.ndarray) -> np.ndarray:
        """Return the document bucket of each occurrence."""
        return (places["id"] ^ places["variant"]) % _PRIME % self.count

    def by_document(self, places: np.ndarray) -> dict:
        """Pack occurrences into `PACKED_SCHEMA` rows, partitioned by document bucket."""
        return pack_records(self.of(places), places)

    def by_hash(self, places: np.ndarray, key: str) -> dict:
        """Pack occurrences into `PACKED_SCHEMA` rows, hash-partitioned by `key`."""
        return pack_records(
            mix(places[key].astype(np.uint64)).view(np.int64) % self.count, places
        )

    def earliest(
        self,
        packed_df: DataFrame,
        kind: np.dtype,
        keys: Sequence[str],
        by: Sequence[str],
    ) -> DataFrame:
        """For each bucket's keys, return the globally earliest occurrence if it is in another bucket."""

        def select_local_earliest(bucket: pa.Table) -> dict:
            return self.by_hash(
                select_extreme_per_key(unpack_records(bucket, kind), keys, by)[0],
                keys[0],
            )

        def select_global_earliest(hash_partition: pa.Table) -> dict:
            candidates = unpack_records(hash_partition, kind)
            earliest_records, group_ids = select_extreme_per_key(candidates, keys, by)
            source_buckets = self.of(candidates)
            is_superseded = source_buckets != self.of(earliest_records)[group_ids]
            return pack_records(
                source_buckets[is_superseded],
                earliest_records.take(group_ids[is_superseded]),
            )

        candidates_df = tasks.map_groups(
            packed_df, "part", select_local_earliest, PACKED_SCHEMA
        )
        return tasks.map_groups(
            candidates_df, "part", select_global_earliest, PACKED_SCHEMA
        )


def lookup_earliest(
    places: np.ndarray,
    remote_earliest: pa.Table,
    keys: Sequence[str],
    by: Sequence[str],
) -> np.ndarray:
    """Map each of a bucket's occurrences to the earliest with its `keys`, using `Buckets.earliest` output."""
    earliest_records, group_ids = select_extreme_per_key(
        np.concatenate([places, unpack_records(remote_earliest, places.dtype)]),
        keys,
        by,
    )
    return earliest_records.take(group_ids[: len(places)])
