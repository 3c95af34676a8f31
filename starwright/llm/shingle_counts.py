"""Corpus-wide shingle counting and filtering that avoids shuffling one row per shingle.

Texts are grouped into blocks of consecutive ids. Each block emits its distinct shingles once,
packed into one row per hash range, and receives the total counts of those that repeat. This
pre-aggregation limits skew: even a hot shingle appears in its range only about once per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starwright.llm import tasks
from starwright.llm.words import slice_bytes

_PACKED_FIELDS = {"block": pa.int64(), "shingles": pa.binary(), "counts": pa.binary()}
PARTIAL_COUNTS_SCHEMA = pa.schema({"range": pa.int64()} | _PACKED_FIELDS)
TOTAL_COUNTS_SCHEMA = pa.schema(_PACKED_FIELDS | {"in_earlier_block": pa.binary()})

# Amount of text whose shingles a task aggregates at a time.
_TEXT_BYTES_PER_RANGE = 4 << 20

_FILTER_BITS_PER_SHINGLE = 32
MAX_SIEVE_BYTES = 32 << 20


def assign_blocks(rows: DataFrame) -> DataFrame:
    """Add a `block` column, the block's minimum id, to rows that are range-partitioned by `id`.

    A block is roughly one Arrow batch. Rows with the same id always share a block.
    """

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        last_id = last_block = None
        for batch in batches:
            blocks = batch["id"].to_numpy().copy()
            is_new_id, last_id = blocks != last_id, blocks[-1]
            if not is_new_id.all():
                blocks[~is_new_id] = last_block
            blocks[is_new_id] = last_block = blocks[is_new_id.argmax()]
            yield {name: batch[name] for name in batch.column_names} | {"block": blocks}

    schema = to_arrow_schema(rows.schema).append(pa.field("block", pa.int64()))
    return tasks.map_batches(rows.sortWithinPartitions("id"), add_block_ids, schema)


def total_text_bytes(rows: DataFrame, text: str) -> int:
    """Return the total size of a text column in bytes."""
    return rows.agg(F.sum(F.octet_length(text))).first()[0] or 0


def choose_num_ranges(spark: SparkSession, size: int) -> int:
    """Choose enough hash ranges to keep each one small and give every task several."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(size // _TEXT_BYTES_PER_RANGE, 4 * partitions)


def _packed(offsets: np.ndarray, **columns: np.ndarray) -> dict:
    return {
        name: slice_bytes(values.view(np.uint8), offsets * values.itemsize).cast(
            pa.binary()
        )
        for name, values in columns.items()
    }


def _unpack_array(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def count_block_shingles(block: int, shingles: np.ndarray, n_ranges: int) -> dict:
    """Count all or some of a block's shingles, returning `PARTIAL_COUNTS_SCHEMA` columns."""
    distinct, counts = np.unique(shingles, return_counts=True)
    ranges, range_starts = np.unique(
        (distinct >> 32) * np.uint64(n_ranges) >> 32, return_index=True
    )
    packed = _packed(
        np.append(range_starts, len(distinct)), shingles=distinct, counts=counts
    )
    return {
        "range": ranges.view(np.int64),
        "block": np.full(len(ranges), block),
    } | packed


def add_up(tallies: pa.Table) -> dict:
    """Sum one hash range's partial counts into `TOTAL_COUNTS_SCHEMA`, keeping repeated shingles."""
    sizes = np.array([len(packed.as_buffer()) // 8 for packed in tallies["shingles"]])
    blocks = tallies["block"].to_numpy()
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    distinct, inverse = np.unique(
        _unpack_array(tallies["shingles"], np.uint64), return_inverse=True
    )
    totals = np.zeros(len(distinct), np.int64)
    earliest_block = np.full(len(distinct), blocks.max())
    np.add.at(totals, inverse, _unpack_array(tallies["counts"], np.int64))
    np.minimum.at(earliest_block, inverse, blocks[row_indices])
    is_repeated = totals[inverse] > 1
    row_indices = row_indices[is_repeated]
    inverse = inverse[is_repeated]
    output_rows, row_starts = np.unique(row_indices, return_index=True)
    return {"block": blocks[output_rows]} | _packed(
        np.append(row_starts, len(row_indices)),
        shingles=distinct[inverse],
        counts=totals[inverse],
        in_earlier_block=earliest_block[inverse] < blocks[row_indices],
    )


def look_up(
    shingles: np.ndarray, ids: np.ndarray, totals: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return each shingle's corpus-wide count and whether it occurs in a text with a smaller id.

    `shingles` must cover a whole block. `ids` holds each shingle's text id, in ascending order.
    """
    distinct, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    counts = np.ones(len(distinct), np.int64)
    in_earlier_block = np.zeros(len(distinct), bool)
    repeated_indices = np.searchsorted(
        distinct, _unpack_array(totals["shingles"], np.uint64)
    )
    counts[repeated_indices] = _unpack_array(totals["counts"], np.int64)
    in_earlier_block[repeated_indices] = _unpack_array(totals["in_earlier_block"], bool)
    return counts[inverse], in_earlier_block[inverse] | (
        ids[first_indices][inverse] < ids
    )


def build_shingle_filter(rows: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter over the `shingle` column of a materialized table.

    The false positive rate rises once the filter reaches its maximum size.
    """
    n_words = min(
        rows.count() * _FILTER_BITS_PER_SHINGLE // 64 + 1, MAX_SIEVE_BYTES // 8
    )
    by_word = rows.groupBy(
        (F.shiftrightunsigned("shingle", 6) % n_words).cast("int").alias("word")
    )
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(shingle & 63))) as bits")
    ).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint64)


def passes(shingles: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Test shingles against the Bloom filter. False positives are possible; false negatives are not."""
    return (bitset[(shingles >> 6) % len(bitset)] >> (shingles & 63) & 1).astype(bool)
