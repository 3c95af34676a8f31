"""Benchmark decontamination by Wu-Manber search (Wu and Manber, 1994), with words as the alphabet.

Every window of a benchmark item is a pattern. The search inspects only the block of words that
would end a match. A shift table gives the distance to skip; when the shift is zero, the block's
hash bucket lists the candidate patterns to verify. Documents are searched map-side.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm import spans, tasks
from starwright.llm.words import (
    WordBatch,
    build_translation_table,
    hash_ngrams,
    expand_ranges,
)
from starwright.operators.frames import union_by_name
from starwright.operators.joins import skew_join

# Words are runs of ASCII letters, digits and non-ASCII characters.
_NORMALIZATION_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Words scanned per cursor. All cursors advance together in one vectorized NumPy step.
_LANE_LENGTH = 96
_SHARD_SLOTS = 4096
_HALF_BITS = np.uint64(32)

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(_SPAN_TYPE),
    }
)


class WuManberMatcher:
    """A multi-pattern matcher for the word windows of `items` defined by `starts` and `sizes`.

    Identical windows are deduplicated, so an instruction prefix shared by all items is compared once.
    """

    def __init__(self, items: WordBatch, starts: np.ndarray, sizes: np.ndarray):
        self.items = items
        self.shortest = int(sizes.min())
        self.block = min(3, (self.shortest + 1) // 2)
        self.last_block = self.shortest - self.block
        self.slot_mask = np.uint64((1 << (8 * len(items.starts)).bit_length()) - 1)

        self.shifts = np.full(
            int(self.slot_mask) + 1, min(self.last_block + 1, 255), np.uint8
        )
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(items, starts + offset)] = min(
                self.last_block - offset, 255
            )

        keys = self._keys(items, starts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        windows = np.column_stack([starts, sizes])[order].astype(np.int32)
        distinct_indices = np.delete(np.arange(len(keys)), self._repeats(keys, windows))
        self.keys = keys[distinct_indices]
        self.patterns = windows[distinct_indices]
        self._owners = items.text_of(windows[:, 0]).astype(np.int32)
        self._first_owner = np.append(distinct_indices, len(keys)).astype(np.int32)

    def _repeats(self, keys: np.ndarray, windows: np.ndarray) -> list[int]:
        """Return indices of windows equal to the previous one, comparing words since keys can collide."""
        get_words = self.items.spelled
        candidates = np.flatnonzero(np.diff(keys) == 0) + 1
        return [
            i
            for i in candidates
            if get_words(*windows[i]) == get_words(*windows[i - 1])
        ]

    def items_with(self, pattern_idx: int) -> list[int]:
        """Return the item index of each window that equals the given pattern."""
        return self._owners[
            self._first_owner[pattern_idx] : self._first_owner[pattern_idx + 1]
        ].tolist()

    def _slots(self, words: WordBatch, block_starts: np.ndarray) -> np.ndarray:
        return hash_ngrams(words.hashes, block_starts, self.block) & self.slot_mask

    def _keys(self, words: WordBatch, starts: np.ndarray) -> np.ndarray:
        """Build sort keys from the suffix block's bucket (high bits) and the prefix hash (low bits)."""
        prefix_hash = hash_ngrams(words.hashes, starts, max(self.last_block, 1))
        return (
            self._slots(words, starts + self.last_block) << _HALF_BITS
            | prefix_hash >> _HALF_BITS
        )

    def stops(self, words: WordBatch) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot skip."""
        limit = len(words.starts) - self.shortest + 1
        cursors = np.arange(0, limit, _LANE_LENGTH)
        ends = np.minimum(cursors + _LANE_LENGTH, limit)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + self.last_block)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidate_starts)

    def occurrences(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start position, word count, pattern index) for every match."""
        candidate_starts = self.stops(words)
        keys = self._keys(words, candidate_starts)
        lows, highs = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        candidates = np.column_stack(
            [words.text_of(candidate_starts), candidate_starts, lows, highs]
        )[lows < highs]
        for text_idx, position, low, high in candidates.tolist():
            remaining_words = words.first[text_idx + 1] - position
            for pattern_idx, (start, size) in enumerate(
                self.patterns[low:high].tolist(), low
            ):
                if size <= remaining_words and words.spelled(
                    position, size
                ) == self.items.spelled(start, size):
                    yield text_idx, position, size, pattern_idx


class BenchmarkIndex:
    """A search index over the word windows of benchmark items.

    The shortest pattern limits every shift, so patterns are grouped into matchers by length. This
    keeps a one-word item from slowing the search for the others.
    """

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        self.item_ids = item_ids
        items = WordBatch(pa.array(texts, pa.string()), _NORMALIZATION_TABLE)
        window_counts = np.minimum(
            items.counts, np.maximum(items.counts - window + 1, 1)
        )
        starts = expand_ranges(items.first[:-1], window_counts)
        sizes = np.repeat(np.minimum(items.counts, window), window_counts)
        size_classes = np.where(sizes == window, -1, np.log2(sizes).astype(int))
        self.searches = [
            WuManberMatcher(
                items,
                starts[size_classes == size_class],
                sizes[size_classes == size_class],
            )
            for size_class in np.unique(size_classes)
        ]

    def hits(self, texts: pa.Array, prior_hits: pa.Array | None = None) -> pa.Array:
        """Return each text's benchmark hits, merged with its list of `prior_hits` from other items."""
        words = WordBatch(texts, _NORMALIZATION_TABLE)
        matched_spans = defaultdict(set)
        item_ids = defaultdict(set)
        for matcher in self.searches:
            matches = set()
            for text_idx, position, size, pattern_idx in matcher.occurrences(words):
                first_word = position - int(words.first[text_idx])
                matched_spans[text_idx].add((first_word, first_word + size))
                matches.add((text_idx, pattern_idx))
            for text_idx, pattern_idx in matches:
                item_ids[text_idx].update(
                    self.item_ids[item_idx]
                    for item_idx in matcher.items_with(pattern_idx)
                )
        for text_idx, results in enumerate(
            [] if prior_hits is None else prior_hits.to_pylist()
        ):
            for result in results or []:
                matched_spans[text_idx].update(
                    (s["first_word"], s["end_word"]) for s in result["hit_spans"]
                )
                item_ids[text_idx].update(result["item_ids"])

        rows = [(count, 0, [], []) for count in words.counts.tolist()]
        for text_idx, windows in matched_spans.items():
            word_spans = spans.merged(windows)
            word_offset, byte_offset = words.first[text_idx], words.offsets[text_idx]
            byte_spans = [
                (
                    words.starts[word_offset + first_word] - byte_offset,
                    words.ends[word_offset + end_word - 1] - byte_offset,
                )
                for first_word, end_word in word_spans
            ]
            char_spans = spans.to_code_point_spans(words.texts[text_idx], byte_spans)
            rows[text_idx] = (
                rows[text_idx][0],
                sum(end_word - first_word for first_word, end_word in word_spans),
                sorted(item_ids[text_idx] - {None}),
                [
                    word_span + char_span
                    for word_span, char_span in zip(word_spans, char_spans, strict=True)
                ],
            )
        return pa.array(rows, _HITS_TYPE)


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split items into shards of at most `max_bytes`, unless a single hash slot exceeds that limit."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text != ''"
    )
    slot = F.pmod(F.xxhash64("item_id", "text"), F.lit(_SHARD_SLOTS))
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    shard_starts, shard_bytes = [0], 0
    for slot_id, slot_bytes in sorted(
        items.groupBy(slot).agg(F.sum(item_bytes)).collect()
    ):
        if shard_bytes and shard_bytes + slot_bytes > max_bytes:
            shard_starts = [*shard_starts, slot_id]
            shard_bytes = 0
        shard_bytes += slot_bytes
    bounds = zip(shard_starts, [*shard_starts[1:], _SHARD_SLOTS], strict=True)
    return [items.filter((slot >= low) & (slot < high)) for low, high in bounds]


def _find_shard_hits(shard: DataFrame, window: int, *columns: str) -> Column:
    spark, items = shard.sparkSession, shard.collect()
    index = spark.sparkContext.broadcast(
        BenchmarkIndex(
            [item.item_id for item in items], [item.text for item in items], window
        )
    )
    return tasks.make_arrow_udf(
        spark, lambda *arrays: index.value.hits(*arrays), _HITS_TYPE
    )(*columns)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag n-gram overlap between the `text` of `docs` and `benchmark` items (`item_id`, `text`).

    Words are compared with A-Z lower-cased and ASCII punctuation ignored. A pattern is `window`
    consecutive words of an item, or the entire item if it is shorter. Every row of `docs` is
    returned, with these columns added or replaced:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the ids of the matched items, as sorted distinct strings;
    - `hit_spans`: the matched spans, as word and code point offsets;
    - `contaminated`: whether at least one word, and at least `min_percent`% of words, matched.

    A null or empty text has no words and is not flagged; an empty benchmark flags nothing. Texts
    are searched in full regardless of length, and duplicate rows get the same result. An item
    without words matches nothing, an item with a null id matches but is omitted from `item_ids`,
    and duplicate items or ids count once.

    Items are broadcast in shards of `max_shard_bytes`. Each shard beyond the first costs one more
    scan of `docs`, whose hits are joined back on the digest of the text.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    *prior_shards, last_shard = _shard_benchmark(benchmark, max_shard_bytes)
    digest_col = tasks.temp_column_name()
    prior_hits_col = tasks.temp_column_name()
    input_cols = ["text"]
    if prior_shards:
        docs = docs.withColumn(digest_col, F.sha2("text", 256))
        scans = (
            docs.select(
                digest_col,
                F.explode(F.array(_find_shard_hits(shard, window, "text"))).alias(
                    "hits"
                ),
            )
            for shard in prior_shards
        )
        hits_df = union_by_name(
            tasks.materialize_and_clean_shuffles(
                scan.filter("hits.n_hit > 0").distinct()
            )
            for scan in scans
        )
        hits_by_digest = hits_df.groupBy(digest_col).agg(
            F.collect_list("hits").alias(prior_hits_col)
        )
        docs, input_cols = skew_join(docs, hits_by_digest, [digest_col], "left"), [
            "text",
            prior_hits_col,
        ]
    annotated_df = tasks.with_struct_fields(
        docs, _find_shard_hits(last_shard, window, *input_cols)
    ).drop(digest_col, prior_hits_col)
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return annotated_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    )
