"""Split off rows with unique keys so that only potential duplicates need to be shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.runtime import scratch

MAX_FILTER_BYTES = 16 << 20

_BITS_PER_KEY = 12
# With fewer bits per key, most rows would pass the Bloom filter as false positives.
_MIN_BITS_PER_KEY = 2
# Each broadcast row holds a page of 64-bit words to amortize the per-row overhead.
_WORDS_PER_PAGE = 32


def _place(key_hash: Column, num_pages: int) -> tuple[Column, Column, Column]:
    """Map a 64-bit hash to a Bloom filter page, a word index in that page and a three-bit mask."""
    shifts = (
        F.pmod(F.shiftright(key_hash, 6 * n), F.lit(64)).cast("int") for n in range(3)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_WORDS_PER_PAGE)).cast("int")
    return (
        F.pmod(F.shiftright(key_hash, 32), F.lit(num_pages)),
        word_index,
        bit1.bitwiseOR(bit2).bitwiseOR(bit3),
    )


def _build_bloom_filter(hashes_df: DataFrame, num_pages: int) -> DataFrame:
    page, word_index, mask = _place(F.col("digest"), num_pages)
    by_word = hashes_df.groupBy(page.alias("_page"), word_index.alias("word"))
    by_page = by_word.agg(F.bit_or(mask).alias("bits")).groupBy("_page")
    sparse_df = by_page.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")
    )
    word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1))
    dense_words = F.transform(
        word_indices, lambda index: F.try_element_at("set", index)
    )
    return sparse_df.select("_page", dense_words.alias("_words"))


def split_duplicate_candidates(
    rows: DataFrame, key: str, scratch_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` is definitely unique and potential duplicates.

    Only key hashes are shuffled. Duplicate hashes are materialized in `scratch_dir` and broadcast
    as a size-limited Bloom filter; as it saturates, more unique rows become false positives.
    `rows` is read three times and should be a plain scan of stored data.
    """
    key_hash = F.xxhash64(key)
    counts_df = rows.groupBy(key_hash.alias("digest")).count()
    duplicate_hashes_df = scratch.materialize(
        counts_df.filter("count > 1").select("digest"), scratch_dir
    )
    num_duplicates = duplicate_hashes_df.count()
    max_bits = 8 * MAX_FILTER_BYTES
    if num_duplicates == 0:
        return rows, rows.limit(0)
    if num_duplicates * _MIN_BITS_PER_KEY > max_bits:
        return rows.limit(0), rows
    num_pages = max(
        min(num_duplicates * _BITS_PER_KEY, max_bits) // (64 * _WORDS_PER_PAGE), 1
    )
    page, word_index, mask = _place(key_hash, num_pages)
    joined_df = rows.join(
        F.broadcast(_build_bloom_filter(duplicate_hashes_df, num_pages)),
        page == F.col("_page"),
        "left",
    )
    is_candidate = F.get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    unique_df = joined_df.filter(~is_candidate)
    candidates_df = joined_df.filter(is_candidate)
    return unique_df.select(*rows.columns), candidates_df.select(*rows.columns)
