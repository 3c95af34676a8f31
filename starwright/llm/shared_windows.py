"""Vectorized detection of candidate duplicate passages from compact windows.

Most min-hashes occur only once, so windows are shuffled as packed binary records, and only those
with a shared min-hash are sent on to the document buckets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starwright.llm import buckets
from starwright.llm.buckets import DOC_KEY_FIELDS, Buckets
from starwright.llm.words import sizes_to_offsets, run_start_mask, mix, slice_bytes

Columns = dict[str, np.ndarray]

PACKED_WINDOWS_SCHEMA = pa.schema({"range": pa.int64(), "windows": pa.binary()})
WINDOWS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "variant": pa.int32(),
        "function": pa.int8(),
        "min_hash": pa.int64(),
    }
    | dict.fromkeys(["start", "last_start", "end"], pa.int32())
)
_DOC_KEY_TYPE = pa.struct({"id": pa.int64(), "variant": pa.int32()})
_STARTS_TYPE = pa.struct(dict.fromkeys(["start", "last_start"], pa.int32()))
CANDIDATES_SCHEMA = pa.schema(
    {"doc": _DOC_KEY_TYPE, "source": _DOC_KEY_TYPE, "run": pa.int64()}
    | dict.fromkeys(["start", "source_start", "end", "source_end"], pa.int32())
    | {"contested": pa.list_(_STARTS_TYPE)}
)
REGIONS_SCHEMA = pa.schema(
    [WINDOWS_SCHEMA.field(name) for name in (*DOC_KEY_FIELDS, "start", "end")]
)
POSITION_FIELDS = *DOC_KEY_FIELDS, "start", "last_start", "end"
WINDOW_DTYPE = np.dtype(
    [(field.name, field.type.to_pandas_dtype()) for field in WINDOWS_SCHEMA]
)
_RECORD_DTYPE = np.dtype([*WINDOW_DTYPE.descr, ("repeats_in_batch", bool)])
_HASH_OCCURRENCE_DTYPE = np.dtype(
    [
        *((name, WINDOW_DTYPE[name]) for name in (*DOC_KEY_FIELDS, "min_hash")),
        ("is_uncut", bool),
    ]
)


def _is_duplicated(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted values that occur more than once, given their `run_start_mask`."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def _take_rows(columns: Columns, selection: np.ndarray | slice) -> Columns:
    return {name: values[selection] for name, values in columns.items()}


def pack_windows(n_ranges: int, **columns: np.ndarray) -> dict:
    """Pack a batch of `WINDOWS_SCHEMA` columns into one `PACKED_WINDOWS_SCHEMA` row per hash range.

    Duplicates within a batch are already known to be shared, so their range is salted with their
    occurrence index. This limits skew: for a hot min-hash, a range receives a few windows per batch
    rather than one per document.
    """
    records = np.empty(len(columns["min_hash"]), _RECORD_DTYPE)
    for name in WINDOWS_SCHEMA.names:
        records[name] = columns[name]
    order = np.argsort(columns["min_hash"])
    row_indices = np.arange(len(records))
    hashes = columns["min_hash"][order]
    is_run_start = run_start_mask(hashes)
    records["repeats_in_batch"][order] = _is_duplicated(is_run_start)
    salt = row_indices - np.maximum.accumulate(row_indices * is_run_start)
    ranges = (mix((hashes + salt).view(np.uint64)) >> 32) * np.uint64(n_ranges) >> 32
    ranges, order = np.divmod(
        np.sort(ranges.view(np.int64) * len(row_indices) + order), len(row_indices)
    )
    range_starts = np.flatnonzero(run_start_mask(ranges))
    byte_offsets = np.append(range_starts, len(row_indices)) * _RECORD_DTYPE.itemsize
    windows = slice_bytes(records.take(order).view(np.uint8), byte_offsets)
    return {"range": ranges[range_starts], "windows": windows.cast(pa.binary())}


def filter_shared_windows(range_packs: pa.Table) -> dict:
    """Return one hash range's windows whose min-hash occurs more than once, as `WINDOWS_SCHEMA`."""
    records = np.frombuffer(b"".join(range_packs["windows"].to_pylist()), _RECORD_DTYPE)
    hashes = records["min_hash"].copy()
    order = np.argsort(hashes)
    is_shared = (
        _is_duplicated(run_start_mask(hashes[order]))
        | records["repeats_in_batch"][order]
    )
    shared = records.take(order[is_shared])
    return {name: shared[name].copy() for name in WINDOWS_SCHEMA.names}


def to_buckets(dealt: Buckets, range_packs: pa.Table) -> dict:
    """Deduplicate one hash range's shared windows and bucket them by document."""
    shared = buckets.to_records(WINDOW_DTYPE, filter_shared_windows(range_packs))
    return dealt.by_document(
        buckets.distinct(shared, [*DOC_KEY_FIELDS, "start", "function"])
    )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Rebatch sorted windows so that no document is split across batches.

    Rows are deduplicated within each input batch, so duplicate documents add at most one extra
    window per batch.
    """

    def concat_chunks(chunks: list[Columns]) -> Columns:
        return {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }

    pending, last_doc = [], None
    for batch in filter(len, batches):
        windows = {name: batch[name].to_numpy() for name in batch.column_names}
        windows = _take_rows(windows, run_start_mask(*windows.values()))
        doc = windows["id"][-1], windows["variant"][-1]
        split_index = np.flatnonzero(run_start_mask(windows["id"], windows["variant"]))[
            -1
        ]
        if split_index or pending and doc != last_doc:
            yield concat_chunks([*pending, _take_rows(windows, slice(split_index))])
            pending = []
        pending.append(_take_rows(windows, slice(split_index, None)))
        last_doc = doc
    if pending:
        yield concat_chunks(pending)


def _find_collisions(
    windows: Columns, hash_functions: int, min_collisions: int
) -> Columns:
    """Return the colliding and contested windows, based on the windows active at each start.

    A window collides if at least `min_collisions` active windows agree on its source in another
    document. It is contested if every hash function has an active window and fewer than
    `min_collisions` of them are the earliest occurrence of their min-hash.

    Windows of the same hash function don't overlap. When sorted by start, only a function's latest
    window can contain a given start, so the interval join reduces to a single sweep.
    """

    def matches_source(*names: str) -> np.ndarray:
        return np.all(
            [windows[name] == windows[f"source_{name}"] for name in names], axis=0
        )

    row_indices = np.arange(len(windows["id"]))
    doc_start = np.maximum.accumulate(
        row_indices * run_start_mask(windows["id"], windows["variant"])
    )
    is_self_match = matches_source("id", "variant")
    is_earliest = is_self_match & matches_source("start", "last_start", "end")
    source_id = windows["source_id"]
    source_variant = windows["source_variant"]
    low = windows["source_start"]
    high = windows["source_last_start"]
    last_start = min_last_start = windows["last_start"]
    n_active, n_earliest, n_matching = np.zeros((3, len(row_indices)), np.int8)
    for function in range(hash_functions):
        latest = np.maximum.accumulate(
            np.where(windows["function"] == function, row_indices, -1)
        )
        is_active = (latest >= doc_start) & (last_start[latest] >= windows["start"])
        same_source = (source_id[latest] == source_id) & (
            source_variant[latest] == source_variant
        )
        n_active += is_active
        n_earliest += is_active & is_earliest[latest]
        n_matching += (
            is_active & same_source & (low[latest] <= high) & (low <= high[latest])
        )
        min_last_start = np.minimum(min_last_start, last_start[latest])
    collides = (n_matching >= min_collisions) & ~is_self_match
    contested = (n_active == hash_functions) & (n_earliest < min_collisions)
    sources = {
        name: windows[name] * collides for name in windows if name.startswith("source_")
    }
    derived = {
        "doc": doc_start,
        "collides": collides,
        "contested": contested,
        "last_start": min_last_start,
    }
    return _take_rows(windows | sources | derived, np.flatnonzero(collides | contested))


def _merge_collisions(collisions: Columns) -> dict:
    """Merge consecutive colliding windows that overlap in both the document and the source."""
    group_keys = "source_variant", "source_id", "collides", "doc"
    windows = _take_rows(
        collisions, np.lexsort([collisions[name] for name in group_keys])
    )
    current = _take_rows(windows, slice(1, None))
    previous = _take_rows(windows, slice(-1))
    is_run_start = run_start_mask(*(windows[name] for name in group_keys))
    is_run_start[1:] |= (
        (current["start"] > previous["end"])
        | (current["source_start"] > previous["source_end"])
        | (current["source_end"] < previous["source_start"])
    )
    run_starts = np.flatnonzero(is_run_start)
    first = _take_rows(windows, run_starts)
    contested_starts = [
        windows[field.name][windows["contested"]] for field in _STARTS_TYPE
    ]
    offsets = sizes_to_offsets(windows["contested"])[
        np.append(run_starts, len(is_run_start))
    ].astype(np.int32)
    return {
        "doc": pa.StructArray.from_arrays(
            [first["id"], first["variant"]], fields=list(_DOC_KEY_TYPE)
        ),
        "source": pa.StructArray.from_arrays(
            [first["source_id"], first["source_variant"]],
            fields=list(_DOC_KEY_TYPE),
            mask=pa.array(~first["collides"]),
        ),
        "run": np.arange(len(run_starts)),
        **{
            name: np.minimum.reduceat(windows[name], run_starts)
            for name in ("start", "source_start")
        },
        **{
            name: np.maximum.reduceat(windows[name], run_starts)
            for name in ("end", "source_end")
        },
        "contested": pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(contested_starts, fields=list(_STARTS_TYPE)),
        ),
    }


def find_candidates(
    hash_functions: int, min_collisions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield `CANDIDATES_SCHEMA` columns from windows sorted by document, start and function.

    Each window's `source_*` columns hold the position of the earliest window with the same min-hash.
    """
    for windows in _rebatch_by_document(batches):
        collisions = _find_collisions(windows, hash_functions, min_collisions)
        if len(collisions["doc"]):
            yield _merge_collisions(collisions)


def bucket_candidates(
    hash_functions: int, min_collisions: int, bucket: pa.Table, answers: pa.Table
) -> dict:
    """Return a bucket's candidate passages as `CANDIDATES_SCHEMA` columns.

    Each window's source is the earliest window with the same min-hash.
    """
    windows = buckets.unpack_records(bucket, WINDOW_DTYPE)
    windows = windows.take(
        np.lexsort([windows[name] for name in ("function", "start", *DOC_KEY_FIELDS)])
    )
    sources = buckets.lookup_earliest(windows, answers, ["min_hash"], POSITION_FIELDS)
    joined = {name: windows[name].copy() for name in (*POSITION_FIELDS, "function")}
    joined |= {f"source_{name}": sources[name].copy() for name in POSITION_FIELDS}
    candidates = find_candidates(
        hash_functions, min_collisions, iter([pa.record_batch(joined)])
    )
    batches = [
        pa.RecordBatch.from_pydict(columns, CANDIDATES_SCHEMA) for columns in candidates
    ]
    table = pa.Table.from_batches(batches, CANDIDATES_SCHEMA)
    return {name: table[name] for name in CANDIDATES_SCHEMA.names}


def sharers(dealt: Buckets, bucket: pa.Table, cuts: pa.Table) -> dict:
    """Return each min-hash's first document in a bucket, and the last where it is not within `cuts`."""
    windows = buckets.unpack_records(bucket, WINDOW_DTYPE)
    uncut = windows.compress(~buckets.is_within_spans(windows, cuts))
    first, _ = buckets.select_extreme_per_key(windows, ["min_hash"], DOC_KEY_FIELDS)
    last, _ = buckets.select_extreme_per_key(
        uncut, ["min_hash"], DOC_KEY_FIELDS, np.maximum
    )
    columns = {
        name: np.append(first[name], last[name])
        for name in (*DOC_KEY_FIELDS, "min_hash")
    }
    columns["is_uncut"] = np.repeat([False, True], [len(first), len(last)])
    return dealt.by_hash(
        buckets.to_records(_HASH_OCCURRENCE_DTYPE, columns), "min_hash"
    )


def still_open(dealt: Buckets, hash_range: pa.Table) -> dict:
    """Route the first-document `sharers` records of unresolved min-hashes back to their buckets.

    A min-hash is unresolved if it remains uncut in any document other than its first.
    """
    occurrences = buckets.unpack_records(hash_range, _HASH_OCCURRENCE_DTYPE)
    first, group_ids = buckets.select_extreme_per_key(
        occurrences, ["min_hash"], DOC_KEY_FIELDS
    )
    is_unresolved = np.zeros(len(first), bool)
    is_unresolved[
        group_ids[
            occurrences["is_uncut"]
            & buckets.in_other_document(occurrences, first.take(group_ids))
        ]
    ] = True
    return dealt.by_document(
        occurrences.compress(is_unresolved[group_ids] & ~occurrences["is_uncut"])
    )


def stretches(bucket: pa.Table, answers: pa.Table) -> dict:
    """Merge a bucket's windows whose min-hashes are `still_open` into `REGIONS_SCHEMA` spans."""
    windows, unresolved = buckets.unpack_records(
        bucket, WINDOW_DTYPE
    ), buckets.unpack_records(answers, _HASH_OCCURRENCE_DTYPE)
    hashes = np.sort(unresolved["min_hash"])
    probes = windows["min_hash"]
    windows = windows.compress(
        hashes.searchsorted(probes) < hashes.searchsorted(probes, "right")
    )
    return buckets.merge_spans(
        {name: windows[name] for name in DOC_KEY_FIELDS},
        windows["start"],
        windows["end"],
    )
