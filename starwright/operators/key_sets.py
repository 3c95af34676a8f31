"""Look up a batch of keys in a large table at a cost that scales with the batch size."""

from collections.abc import Iterator, Sequence
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import skew_join

# More ranges improve data skipping, but every scanned row is compared against all of them.
_MAX_RANGES = 32
_MAX_PREFIX_LENGTH = 16
_BYTES_PER_ENTRY = 48

# A merge holds a dozen broadcasts at once, and building one takes several times its size in memory.
MAX_BROADCAST_BYTES = 4 << 20

# Split block Bloom filter, stored as one row per block: a key sets one bit in each word of a block.
_BLOOM_WORD_COLS = [f"_sieve_word_{i}" for i in range(6)]
_BLOOM_BLOCK_COL = "_sieve_row"
_KEYS_PER_BLOOM_BLOCK = 40
MAX_SIEVE_ROWS = 400_000


def _any_of(conditions: Sequence[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


class KeySet:
    """The non-null keys of a single-column DataFrame, which should be cheap to rescan.

    The keys are summarized as min/max ranges, one per prefix, using the longest prefix length that
    yields at most `_MAX_RANGES`. Spark pushes the range predicates down to the scan, where Parquet
    statistics skip row groups and pages outside them. In a table sorted by the key, looking up
    recent keys therefore reads almost no historical data.

    Small key sets are broadcast. For larger ones, a Bloom filter of bounded size is broadcast
    instead, which removes most non-matching rows before the shuffle join on the exact keys.
    """

    def __init__(self, keys_df: DataFrame):
        ((self.column, dtype),) = keys_df.dtypes
        self._keys = keys_df.dropna()
        key = F.col(self.column)
        prefix_lengths = self._short_prefixes(dtype)
        key_str = key.cast("string")
        prefixes_df = self._keys.withColumn(
            "_length", F.explode(F.lit(list(prefix_lengths)))
        )
        ranges_df = prefixes_df.groupBy("_length", F.left(key_str, "_length")).agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("n_keys"),
            F.sum(F.octet_length(key_str) + _BYTES_PER_ENTRY).alias("size"),
            F.bool_and(F.is_valid_utf8(key_str)).alias("is_text"),
        )
        coarsest_ranges = ranges_df.orderBy("_length").take(
            _MAX_RANGES * len(prefix_lengths) + 1
        )
        range_sets = (
            list(ranges)
            for _, ranges in groupby(coarsest_ranges, lambda row: row["_length"])
        )
        *_, self._cover = [
            [],
            *takewhile(lambda ranges: len(ranges) <= _MAX_RANGES, range_sets),
        ]

    def _short_prefixes(self, kind: str) -> range:
        """Return the prefix lengths with low cardinality; longer ones would shuffle every key.

        Prefixes of any length cover all keys, so approximate counts are sufficient.
        """
        if kind != "string":
            return range(1)
        lengths = range(1, _MAX_PREFIX_LENGTH + 1)
        count_exprs = (
            f"approx_count_distinct(left(key, {length}), 0.15)" for length in lengths
        )
        counts = self._keys.toDF("key").selectExpr(*count_exprs).first()
        return range(
            len([*takewhile(lambda count: count <= 2 * _MAX_RANGES, counts)]) + 1
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Semi-join `rows` with the keys, broadcasting the keys if they are small enough."""
        if not self._cover:
            return rows.limit(0)
        if all(key_range.is_text for key_range in self._cover):
            key = F.col(self.column)
            rows = rows.filter(
                _any_of(
                    [
                        key.between(key_range.low, key_range.high)
                        for key_range in self._cover
                    ]
                )
            )
        if sum(key_range.size for key_range in self._cover) <= MAX_BROADCAST_BYTES:
            return skew_join(rows, F.broadcast(self._keys), [self.column], "left_semi")
        return skew_join(self._sieved(rows), self._keys, [self.column], "left_semi")

    def _sieved(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` with a Bloom filter. False positives rise once it hits its size cap."""
        n_keys = sum(key_range.n_keys for key_range in self._cover)
        n_blocks = min(n_keys // _KEYS_PER_BLOOM_BLOCK + 1, MAX_SIEVE_ROWS)

        def get_block_index(digest: Column) -> Column:
            return F.shiftrightunsigned(digest, 6 * len(_BLOOM_WORD_COLS)) % n_blocks

        def iter_bit_masks(digest: Column) -> Iterator[tuple[str, Column]]:
            for i, word_col in enumerate(_BLOOM_WORD_COLS):
                bit_index = F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
                yield word_col, F.call_function(
                    "shiftleft", F.lit(1).cast("long"), bit_index
                )

        key_hash = F.xxhash64(F.col(self.column).cast("string"))
        digest = F.col("digest")
        digests_df = self._keys.select(
            key_hash.alias("digest"), get_block_index(key_hash).alias(_BLOOM_BLOCK_COL)
        )
        # Each task sees few keys per block, so partial aggregates would be larger than the digests.
        by_block = digests_df.hint("rebalance", _BLOOM_BLOCK_COL).groupBy(
            _BLOOM_BLOCK_COL
        )
        bloom_df = by_block.agg(
            *(
                F.bit_or(mask).alias(word_col)
                for word_col, mask in iter_bit_masks(digest)
            )
        )
        bit_checks = [
            F.col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in iter_bit_masks(key_hash)
        ]
        conditions = [get_block_index(key_hash) == F.col(_BLOOM_BLOCK_COL), *bit_checks]
        return rows.join(F.broadcast(bloom_df), conditions, "left_semi")
