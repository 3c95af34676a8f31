"""Find near-duplicate passages whose source is not the earliest match on their min-hashes.

1. Only regions (`stretches`) whose windows share min-hashes with a window not yet covered by a
   repeat are searched.
2. A window is pending if all earlier regions combined could cover at least one more of its words.
3. Prefix filtering: a source lacks at most `slack` of a window's shingles, so it must contain one
   of the `slack` + 1 rarest, which serve as probes. Every earlier posting (occurrence) of a probe
   is a candidate, so the filter has no false negatives.
4. Postings are checked in tiers of increasing size until the window is covered or none remain. A
   passage with a million sources is therefore compared with only a few of them.
5. Once all its postings are checked, a probe is exhausted (`spent`) and no longer keeps a word
   pending. After the first tier, the remaining probes are joined only to postings with one of their
   `companions`. This avoids searching for an unmatched word in every copy of the surrounding text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm import buckets, companions, shared_windows, shingle_counts, tasks
from starwright.llm.buckets import DOC_KEY_FIELDS, Buckets
from starwright.llm.passage_matching import (
    Excerpts,
    coverage_mask,
    match_alignments,
    find_candidate_repeats,
)
from starwright.llm.words import as_bytes, sizes_to_offsets, mix, slice_bytes
from starwright.operators.joins import skew_join
from starwright.runtime import scratch

_TIER_GROWTH = 32
_WINDOWS_PER_CHUNK = 2**14

# A region is keyed by its document and starting byte offset. `at` is a word offset within it.
_REGION_KEY = ["id", "variant", "base"]
_POSITION_FIELDS = {"id": pa.int64()} | dict.fromkeys(
    ["variant", "base", "at"], pa.int32()
)
_KNOWN_SHINGLE_DTYPE = np.dtype([("at", np.int32), ("n", np.int64)])
_SEARCH_REGION_SCHEMA = pa.schema(
    {name: _POSITION_FIELDS[name] for name in _REGION_KEY}
    | {"excerpt": pa.binary(), "known": pa.binary()}
)
_ANCHORS_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {"shingle": pa.int64()}
    | dict.fromkeys(["start", "anchor", "end"], pa.int32())
    | {"context": pa.int64(), "others": pa.list_(pa.int64())}
)
_PROBES_SCHEMA = _ANCHORS_SCHEMA.append(pa.field("companions", pa.list_(pa.int64())))
_SOURCE_TYPE = pa.struct(
    map(_ANCHORS_SCHEMA.field, (*_POSITION_FIELDS, "start", "anchor", "end", "others"))
)
_POSTING_COMPANIONS_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "companion": pa.int64(), "source": _SOURCE_TYPE}
)
_DOC_KEY_TYPE = pa.struct({"id": pa.int64(), "variant": pa.int32()})
REPEATS_SCHEMA = pa.schema(
    {"doc": _DOC_KEY_TYPE, "start": pa.int64(), "end": pa.int64()}
    | {"source": _DOC_KEY_TYPE, "source_start": pa.int64(), "source_end": pa.int64()}
    | {"similarity": pa.float64()}
)


@dataclass(frozen=True)
class RepeatSearch:
    """Text processing steps for finding repeats of at least `min_words` with `percent` similarity."""

    min_words: int
    percent: int
    shingle_words: int

    def tallies(
        self, n_ranges: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        """Yield partial shingle counts for each block of regions."""
        for batch in batches:
            excerpts = self._excerpts(batch["excerpt"])
            positions = excerpts.starts(self.shingle_words)
            block_ids = batch["block"].to_numpy()
            shingle_block_ids = np.repeat(block_ids, excerpts.words.counts)[positions]
            for block in np.unique(block_ids):
                shingles = excerpts.shingles[positions[shingle_block_ids == block]]
                yield shingle_counts.count_block_shingles(block, shingles, n_ranges)

    def known(self, block: pa.Table, total_counts: pa.Table) -> dict:
        """Return the block's regions that share enough shingles with earlier documents to repeat."""
        block = block.sort_by("id")
        excerpts = self._excerpts(block["excerpt"])
        positions = excerpts.starts(self.shingle_words)
        row_indices = excerpts.words.text_of(positions)
        ids, is_later_variant = (
            block[name].to_numpy()[row_indices] for name in ("id", "later_variant")
        )
        counts, seen_earlier = shingle_counts.look_up(
            excerpts.shingles[positions], ids, total_counts
        )
        is_known = seen_earlier | is_later_variant & (counts > 1)
        n_known = np.bincount(row_indices[is_known], minlength=len(block))
        is_candidate = (n_known > 0) & (
            (100 + self.percent) * n_known >= 2 * self.percent * excerpts.length
        )
        is_known &= is_candidate[row_indices]
        entries = np.empty(is_known.sum(), _KNOWN_SHINGLE_DTYPE)
        entries["at"], entries["n"] = (positions - excerpts.words.first[row_indices])[
            is_known
        ], counts[is_known]
        packed = slice_bytes(
            entries.view(np.uint8),
            sizes_to_offsets(n_known[is_candidate]) * _KNOWN_SHINGLE_DTYPE.itemsize,
        )
        columns = {
            name: block[name].filter(is_candidate) for name in (*_REGION_KEY, "excerpt")
        }
        return columns | {"known": packed.cast(pa.binary())}

    def anchors(
        self, probe_filter: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        """Yield anchor rows for the shingles in each region that pass `probe_filter`."""
        for batch in batches:
            excerpts = self._excerpts(batch["excerpt"])
            all_usable = np.ones(len(excerpts.shingles), bool)
            positions = excerpts.starts(self.shingle_words)
            matching_positions = positions[
                shingle_counts.passes(excerpts.shingles[positions], probe_filter.value)
            ]
            yield _build_anchor_rows(
                batch, excerpts, matching_positions, all_usable, is_probe=False
            )[1]

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield each pending window's probes, skipping any exhausted or absent from earlier regions."""
        for batch in batches:
            excerpts = self._excerpts(batch["excerpt"])
            words, n_shingles = excerpts.words, len(excerpts.shingles)
            buffers = as_bytes(batch["known"])
            entries = np.frombuffer(b"".join(buffers), _KNOWN_SHINGLE_DTYPE)
            row_offsets = np.repeat(
                words.first[:-1],
                [len(buffer) // _KNOWN_SHINGLE_DTYPE.itemsize for buffer in buffers],
            )
            posting_counts = np.zeros(n_shingles, np.int64)
            posting_counts[row_offsets + entries["at"]] = entries["n"]

            row_indices, *bounds = _flatten_struct_lists(batch["cut"])
            cut_starts, cut_ends = (
                np.searchsorted(words.starts, words.offsets[row_indices] + bound)
                for bound in bounds
            )
            is_known = posting_counts > 0
            windows, is_coverable = find_candidate_repeats(
                excerpts, is_known, self.percent
            )
            is_active = is_known.copy()
            exhausted = batch["spent"].flatten().to_numpy()
            if len(exhausted):
                row_indices = pc.list_parent_indices(batch["spent"]).to_numpy()
                is_active[words.first[row_indices] + exhausted] = False
                _, is_coverable = find_candidate_repeats(
                    excerpts, is_active, self.percent
                )
            pending_words = np.flatnonzero(
                is_coverable & ~coverage_mask(cut_starts, cut_ends - 1, n_shingles)
            )
            slack = excerpts.slack(self.percent)
            probe_positions = np.flatnonzero(
                _select_probes(excerpts, windows, pending_words, posting_counts, slack)
                & is_active
            )
            probe_positions, columns = _build_anchor_rows(
                batch, excerpts, probe_positions, is_known, is_probe=True
            )
            probe_companions = companions.find_probe_companions(
                excerpts,
                probe_positions,
                pending_words,
                is_active & is_coverable,
                slack,
            )
            yield columns | {"companions": probe_companions}

    def accompanied(
        self, companion_filter: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        """Pair each region's `sources` with every nearby shingle that passes `companion_filter`."""
        for batch in batches:
            excerpts = self._excerpts(batch["excerpt"])
            sources = batch["sources"].flatten()
            row_indices = pc.list_parent_indices(batch["sources"]).to_numpy()
            positions = (
                excerpts.words.first[row_indices] + sources.field("at").to_numpy()
            )
            for indices, companion_shingles in companions.find_posting_companions(
                excerpts, positions, companion_filter.value
            ):
                shingles = excerpts.shingles[positions[indices]].view(np.int64)
                yield {
                    "shingle": shingles,
                    "companion": companion_shingles,
                    "source": sources.take(indices),
                }

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Check each excerpt pair's `alignments` at shared shingles and yield the matching passages."""
        for batch in batches:
            sides = [
                pa.RecordBatch.from_struct_array(batch[name])
                for name in ("own", "source")
            ]
            side_excerpts = [self._excerpts(side["excerpt"]) for side in sides]
            row_indices, *bounds = _flatten_struct_lists(batch["alignments"])
            word_positions = []
            for side, excerpts, byte_offsets in zip(
                sides, side_excerpts, (bounds[:3], bounds[3:]), strict=True
            ):
                shifts = excerpts.words.offsets[:-1] - side["start"].to_numpy()
                word_positions.append(
                    np.searchsorted(
                        excerpts.words.starts, shifts[row_indices] + byte_offsets
                    )
                )
            for pair_indices, *bounds, similarities in match_alignments(
                *side_excerpts, *word_positions, self.percent
            ):
                columns = []
                for side, (start, end) in zip(
                    sides, (bounds[:2], bounds[2:]), strict=True
                ):
                    base = pc.add(side["base"], side["start"]).to_numpy()[pair_indices]
                    columns += [
                        side["doc"].take(pair_indices),
                        base + start,
                        base + end,
                    ]
                yield dict(
                    zip(REPEATS_SCHEMA.names, [*columns, similarities], strict=True)
                )

    def _excerpts(self, texts: pa.Array) -> Excerpts:
        return Excerpts(texts, self.shingle_words, self.min_words)


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices, then one array per field."""
    return [
        array.to_numpy()
        for array in (pc.list_parent_indices(lists), *lists.flatten().flatten())
    ]


def _select_probes(
    excerpts: Excerpts,
    windows: np.ndarray,
    pending_words: np.ndarray,
    posting_counts: np.ndarray,
    slack: int,
) -> np.ndarray:
    """Return a mask of shingles such that any source covering a pending word contains one of them.

    Such a source contains one of the rarest shingles of a window around the word. Its passage also
    spans the word, so it contains a shingle shortly before it and one shortly after it. Each word
    uses whichever of these three sets has the fewest postings, which avoids searching every copy
    of common boilerplate for text that merely follows it.
    """
    n_shingles = len(posting_counts)

    def windows_contain_any(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            positions, windows + excerpts.window_words
        ) > np.searchsorted(positions, windows)

    windows = windows[windows_contain_any(pending_words)]
    window_positions = np.flatnonzero(
        coverage_mask(windows, windows + excerpts.length - 1, n_shingles)
    )
    frequency_rank = np.zeros(n_shingles, np.int64)
    costs = np.zeros(n_shingles, np.int64)
    frequency_rank[
        window_positions[
            np.lexsort(
                [excerpts.shingles[window_positions], posting_counts[window_positions]]
            )
        ]
    ] = np.arange(len(window_positions))
    rarest = np.concatenate(
        [
            chunk
            + np.argpartition(
                frequency_rank[chunk + np.arange(excerpts.length)], slack
            )[:, : slack + 1]
            for chunk in np.array_split(
                windows[:, None], len(windows) // _WINDOWS_PER_CHUNK + 1
            )
        ]
    )
    window_costs = posting_counts[rarest].sum(axis=1)
    for offset in range(excerpts.window_words):
        costs[windows + offset] = np.maximum(costs[windows + offset], window_costs)

    row_indices = excerpts.words.text_of(pending_words)
    row_offsets = excerpts.words.first
    prefix_sums = sizes_to_offsets(posting_counts)
    max_distance = max(2 * slack, excerpts.shingle_words - 1)
    lows = np.stack(
        [pending_words - max_distance, pending_words - excerpts.shingle_words + 1]
    )
    lows, highs = np.maximum(lows, row_offsets[row_indices]), np.minimum(
        lows + max_distance, row_offsets[row_indices + 1] - 1
    )
    cheapest_set = np.argmin(
        [costs[pending_words], *(prefix_sums[highs + 1] - prefix_sums[lows])], axis=0
    )
    side_mask = cheapest_set == np.array([[1], [2]])
    is_probe = coverage_mask(lows[side_mask], highs[side_mask], n_shingles)
    is_probe[rarest[windows_contain_any(pending_words[cheapest_set == 0])]] = True
    return is_probe


def _find_periodic_runs(excerpts: Excerpts) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's first and last position in its run of a repeated word or short phrase."""
    shingle_size = excerpts.shingle_words
    shingles = excerpts.shingles
    is_periodic = np.zeros(len(shingles), bool)
    positions = excerpts.starts(shingle_size)
    for period in range(1, shingle_size):
        repeated = np.flatnonzero(shingles[period:] == shingles[:-period])
        is_periodic[repeated] = is_periodic[repeated + period] = True
    positions = positions[is_periodic[positions]]
    positions = positions[np.argsort(shingles[positions], kind="stable")]
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(shingles[positions]) != 0) | (
        np.diff(positions) >= shingle_size
    )
    run_ids = np.cumsum(is_boundary[:-1]) - 1
    run_starts = np.arange(len(shingles))
    run_ends = np.arange(len(shingles))
    run_starts[positions] = positions[is_boundary[:-1]][run_ids]
    run_ends[positions] = positions[is_boundary[1:]][run_ids]
    return run_starts, run_ends


def _build_anchor_rows(
    batch: pa.RecordBatch,
    excerpts: Excerpts,
    positions: np.ndarray,
    is_usable: np.ndarray,
    is_probe: bool,
) -> tuple[np.ndarray, dict]:
    """Return anchor positions and a row for each, whose `context` hashes two windows on either side.

    Periodic runs are anchored at their endpoints. If a probe's run is too short to be a passage by
    itself, a source must also share one of `others`, the surrounding shingles marked in `is_usable`.
    """
    words = excerpts.words
    shingles = excerpts.shingles.view(np.int64)
    run_starts, run_ends = _find_periodic_runs(excerpts)
    is_standalone_run = is_probe & (run_ends - run_starts + 1 >= excerpts.length)
    is_anchor = np.zeros(len(shingles), bool)
    is_anchor[run_starts[positions]] = is_anchor[run_ends[positions]] = True
    is_anchor[positions[is_standalone_run[positions]]] = True
    positions = np.flatnonzero(is_anchor)
    row_indices = words.text_of(positions)
    first = np.maximum(positions - 2 * excerpts.length, words.first[row_indices])
    last = np.minimum(
        positions + 2 * excerpts.length,
        words.first[row_indices + 1] - excerpts.shingle_words,
    )
    _, start, end = excerpts.place(first, last)
    prefix_sums = np.append(np.uint64(0), np.cumsum(excerpts.shingles))
    left_hash = prefix_sums[positions] - prefix_sums[first]
    right_hash = prefix_sums[last + 1] - prefix_sums[positions]
    other_shingles = [None] * len(positions)
    for index in np.flatnonzero((run_ends > run_starts)[positions]):
        context = slice(first[index], last[index] + 1)
        matches_anchor = shingles[context] == shingles[positions[index]]
        if not is_probe or np.ptp(np.flatnonzero(matches_anchor)) + 1 < excerpts.length:
            other_shingles[index] = np.unique(
                shingles[context][is_usable[context] & ~matches_anchor]
            )
    return positions, {name: batch[name].take(row_indices) for name in _REGION_KEY} | {
        "at": positions - words.first[row_indices],
        "shingle": shingles[positions],
        "start": start,
        "anchor": words.starts[positions] - words.offsets[row_indices],
        "end": end,
        "context": (mix(left_hash) + right_hash).view(np.int64),
        "others": pa.array(other_shingles, pa.list_(pa.int64())),
    }


def _add_cut_spans(
    rows: DataFrame, cut_spans: DataFrame, start: str, end: str
) -> DataFrame:
    """Add a `cut` column of `cut_spans` clipped to each row's byte range, relative to its `start`."""
    spans_by_doc = cut_spans.groupBy(*DOC_KEY_FIELDS).agg(
        F.collect_list(F.struct("start", "end")).alias("cut")
    )
    low, high = F.col(start), F.col(end)
    clipped_spans = F.transform(
        F.filter("cut", lambda span: (span.start < high) & (span.end > low)),
        lambda span: F.struct(
            (F.greatest(span.start, low) - low).alias("start"),
            (F.least(span.end, high) - low).alias("end"),
        ),
    )
    joined = skew_join(rows, spans_by_doc, ["id", "variant"], "left")
    return joined.withColumn("cut", F.coalesce(clipped_spans, F.array()))


def _merge_overlapping_spans(places: DataFrame, bucketing: Buckets) -> DataFrame:
    """Merge each group of overlapping spans in a document into a single `start` and `end`."""

    def merge_batch(batch: pa.RecordBatch | pa.Table) -> dict:
        doc_keys = {name: batch[name].to_numpy() for name in DOC_KEY_FIELDS}
        return buckets.merge_spans(
            doc_keys, batch["start"].to_numpy(), batch["end"].to_numpy()
        )

    partially_merged = tasks.map_batches(
        places, partial(map, merge_batch), shared_windows.REGIONS_SCHEMA
    )
    bucketed = partially_merged.withColumn("part", bucketing.of_row())
    return tasks.map_groups(
        bucketed, "part", merge_batch, shared_windows.REGIONS_SCHEMA
    )


def _find_search_regions(
    matched_windows: DataFrame, cut_spans: DataFrame, bucketing: Buckets, work_dir: str
) -> DataFrame:
    """Find regions that share a min-hash with an uncovered window that has an earlier match."""
    find_matches = partial(shared_windows.sharers, bucketing)
    filter_pending = partial(shared_windows.still_open, bucketing)
    bucketed = cut_spans.withColumn("part", bucketing.of_row())
    matches = tasks.map_cogroups(
        matched_windows, bucketed, "part", find_matches, buckets.PACKED_SCHEMA
    )
    pending = tasks.materialize_and_clean_shuffles(
        tasks.map_groups(matches, "part", filter_pending, buckets.PACKED_SCHEMA),
        work_dir,
    )
    return tasks.map_cogroups(
        matched_windows,
        pending,
        "part",
        shared_windows.stretches,
        shared_windows.REGIONS_SCHEMA,
    )


def _add_known_shingles(
    stretches: DataFrame, search: RepeatSearch, work_dir: str
) -> DataFrame:
    """Return regions with `known`: the positions and counts of shingles seen in earlier documents.

    Documents are compared by id only. For any variant after the first of an id, every shingle that
    occurs more than once is treated as possibly coming from an earlier variant.
    """
    total_bytes = shingle_counts.total_text_bytes(stretches, "excerpt")
    count_shingles = partial(
        search.tallies,
        shingle_counts.choose_num_ranges(stretches.sparkSession, total_bytes),
    )
    partial_counts = tasks.map_batches(
        stretches.select("block", "excerpt"),
        count_shingles,
        shingle_counts.PARTIAL_COUNTS_SCHEMA,
    )
    total_counts = tasks.map_groups(
        partial_counts,
        "range",
        shingle_counts.add_up,
        shingle_counts.TOTAL_COUNTS_SCHEMA,
    )
    with scratch.create_temp_folder(stretches.sparkSession) as counts_dir:
        total_counts = tasks.materialize_and_clean_shuffles(total_counts, counts_dir)
        with_known = tasks.map_cogroups(
            stretches, total_counts, "block", search.known, _SEARCH_REGION_SCHEMA
        )
        return tasks.materialize_and_clean_shuffles(with_known, work_dir)


def _holders(anchors: DataFrame, probes: DataFrame, work_dir: str) -> DataFrame:
    """Return each probe's postings as `source`, assigned by hash to tiers of increasing size.

    Postings with the same context give the same result, so only the earliest is kept.
    """
    matched_anchors = skew_join(
        anchors, probes.select("shingle").distinct(), ["shingle"], "left_semi"
    )
    posting = F.struct(*_SOURCE_TYPE.names)
    deduplicated = matched_anchors.groupBy("shingle", "context").agg(
        F.min(posting).alias("source")
    )
    deduplicated = tasks.materialize_and_clean_shuffles(deduplicated, work_dir)
    with_counts = skew_join(
        deduplicated, deduplicated.groupBy("shingle").count(), ["shingle"]
    )
    rank = (
        F.pmod(F.xxhash64("source.id", "source.variant"), F.lit(2**32))
        / 2**32
        * F.col("count")
    )
    tier = F.floor(F.log(float(_TIER_GROWTH), 1 + rank))
    return with_counts.select("shingle", "source", tier.alias("tier"))


def _join_on_companion(
    probes: DataFrame,
    postings: DataFrame,
    stretches: DataFrame,
    search: RepeatSearch,
    work_dir: str,
) -> DataFrame:
    """Join each probe to those of its `postings` that have one of its `companions` nearby."""
    probe_companions = probes.withColumn("companion", F.explode("companions")).drop(
        "companions"
    )
    companion_filter = probes.sparkSession.sparkContext.broadcast(
        companions.build_companion_filter(probe_companions)
    )
    by_region = postings.groupBy(
        *(F.col(f"source.{name}").alias(name) for name in _REGION_KEY)
    )
    region_postings = by_region.agg(F.collect_list("source").alias("sources"))
    excerpts = skew_join(region_postings, stretches, _REGION_KEY).select(
        "sources", "excerpt"
    )
    posting_companions = tasks.map_batches(
        excerpts,
        partial(search.accompanied, companion_filter),
        _POSTING_COMPANIONS_SCHEMA,
    )
    posting_companions = tasks.materialize_and_clean_shuffles(
        posting_companions, work_dir
    )
    companion_filter.unpersist()
    return skew_join(probe_companions, posting_companions, ["shingle", "companion"])


def _filter_pending_regions(
    regions: DataFrame, probes: DataFrame, remaining_postings: DataFrame
) -> DataFrame:
    """Keep regions with a probe in `remaining_postings`, and add their other probes to `spent`."""
    pending_shingles = remaining_postings.select(
        "shingle", F.lit(True).alias("goes_on")
    ).distinct()
    by_region = skew_join(probes, pending_shingles, ["shingle"], "left").groupBy(
        *_REGION_KEY
    )
    exhausted = F.collect_list(F.when(F.isnull("goes_on"), F.col("at"))).alias("ended")
    pending_regions = by_region.agg(
        exhausted, F.max("goes_on").alias("goes_on")
    ).filter("goes_on")
    joined = skew_join(regions, pending_regions, _REGION_KEY)
    return joined.withColumn("spent", F.array_union("spent", "ended")).drop(
        "ended", "goes_on"
    )


def _filter_candidate_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Drop postings that come after the last document that probes for their shingle."""
    max_probe_ids = probes.groupBy("shingle").agg(F.max("id").alias("latest"))
    joined = skew_join(postings, max_probe_ids, ["shingle"])
    return joined.filter(F.col("source.id") <= F.col("latest")).drop("latest")


def _filter_referenced_regions(
    stretches: DataFrame, probes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Keep the regions referenced by a probe or a posting."""
    region_keys = probes.select(_REGION_KEY).union(
        postings.select("source.*").select(_REGION_KEY)
    )
    return skew_join(stretches, region_keys.distinct(), _REGION_KEY, "left_semi")


def _candidates(matches: DataFrame) -> DataFrame:
    """Keep matches between probes and earlier postings, merging nearby ones with the same shift."""
    is_earlier = F.struct("source.id", "source.variant") < F.struct("id", "variant")
    is_compatible = F.coalesce(F.arrays_overlap("others", "source.others"), F.lit(True))
    pairs = matches.filter(is_earlier & is_compatible)
    return pairs.groupBy(
        *_REGION_KEY,
        *(F.col(f"source.{name}").alias(f"source_{name}") for name in _REGION_KEY),
        (F.col("source.at") - F.col("at")).alias("shift"),
        F.shiftright("at", 8).alias("block"),
    ).agg(
        F.shiftright(F.min("source.at"), 8).alias("source_block"),
        *(
            agg_func(f"{side}{name}").alias(f"{prefix}{name}")
            for side, prefix in (("", ""), ("source.", "source_"))
            for name, agg_func in (("start", F.min), ("anchor", F.min), ("end", F.max))
        ),
    )


def _with_excerpts(candidates: DataFrame, stretches: DataFrame) -> DataFrame:
    """Group candidates that are close on both sides into the `alignments` of one excerpt pair.

    The `own` and `source` structs each hold the `doc`, the region's `base`, the `excerpt` and its
    `start` within the region. An alignment is a start, anchor and end offset in each region.
    Periodic text produces many alignments, but grouping them means the text is shuffled only once.
    """
    target_key = _REGION_KEY
    source_key = [f"source_{name}" for name in _REGION_KEY]
    group_keys = *target_key, *source_key, "block", "source_block"
    alignment_fields = [
        (side, name) for side in ("", "source_") for name in ("start", "anchor", "end")
    ]
    grouped = candidates.groupBy(
        F.xxhash64(*group_keys).alias("pair"), F.struct(*group_keys).alias("keys")
    ).agg(
        F.collect_list(
            F.struct(*(side + name for side, name in alignment_fields))
        ).alias("alignments"),
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
    )
    sides = grouped.select("*", "keys.*").selectExpr(
        *("pair", "keys"),
        f"stack(2, true, {', '.join(target_key)}, start, end, alignments,"
        f" false, {', '.join(source_key)}, source_start, source_end, null)"
        f" as (is_own, {', '.join(target_key)}, start, end, alignments)",
    )
    side = F.struct(
        F.struct("id", "variant").alias("doc"),
        *("base", "start"),
        F.expr("substring(excerpt, start + 1, end - start)").alias("excerpt"),
    )
    pairs = skew_join(sides, stretches, _REGION_KEY).groupBy("pair", "keys")
    return pairs.agg(
        F.first(F.when(F.col("is_own"), side), True).alias("own"),
        F.first(F.when(~F.col("is_own"), side), True).alias("source"),
        F.first("alignments", True).alias("alignments"),
    ).drop("pair", "keys")


def _keep_maximal_repeats(repeats: DataFrame) -> DataFrame:
    """Drop repeats contained in another. For identical spans, keep the one with the earliest source."""
    sort_keys = (
        "start",
        F.desc("end"),
        "source",
        "source_start",
        "source_end",
        F.desc("similarity"),
    )
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = repeats.withColumn("reached", F.max("end").over(preceding_rows))
    return with_max_end.filter("reached is null or end > reached").drop("reached")


def add_hidden_repeats(
    repeats: DataFrame,
    matched_windows: DataFrame,
    bucketing: Buckets,
    texts: DataFrame,
    search: RepeatSearch,
    work_dir: str,
) -> DataFrame:
    """Extend `repeats` with those sourced from the other min-hash matches in `matched_windows`."""
    cut_spans = tasks.materialize_and_clean_shuffles(
        _merge_overlapping_spans(repeats.select("doc.*", "start", "end"), bucketing),
        work_dir,
    )
    region_spans = tasks.materialize_and_clean_shuffles(
        _find_search_regions(matched_windows, cut_spans, bucketing, work_dir), work_dir
    )
    excerpts = skew_join(
        region_spans, texts.select("doc.*", "text"), DOC_KEY_FIELDS
    ).selectExpr(
        *DOC_KEY_FIELDS,
        "start as base",
        "substring(cast(text as binary), start + 1, end - start) excerpt",
    )
    is_later_variant = F.col("variant") > F.min("variant").over(
        Window.partitionBy("id")
    )
    deduplicated = excerpts.repartitionByRange("id").dropDuplicates(_REGION_KEY)
    blocks = shingle_counts.assign_blocks(
        deduplicated.withColumn("later_variant", is_later_variant)
    )
    regions = tasks.materialize_and_clean_shuffles(blocks, work_dir)
    pending_regions = _add_known_shingles(regions, search, work_dir)
    pending_regions = pending_regions.withColumn(
        "end", F.col("base") + F.length("excerpt")
    )
    pending_regions = pending_regions.withColumn("spent", F.array().cast("array<int>"))

    def build_probes(rows: DataFrame, cut_spans: DataFrame) -> DataFrame:
        with_cuts = _add_cut_spans(rows, cut_spans, "base", "end")
        return tasks.materialize_and_clean_shuffles(
            tasks.map_batches(with_cuts, search.probes, _PROBES_SCHEMA), work_dir
        )

    probes = build_probes(pending_regions, cut_spans)
    if probes.isEmpty():
        return repeats
    probe_filter = repeats.sparkSession.sparkContext.broadcast(
        shingle_counts.build_shingle_filter(probes)
    )
    anchors = tasks.map_batches(
        regions, partial(search.anchors, probe_filter), _ANCHORS_SCHEMA
    )
    postings = tasks.materialize_and_clean_shuffles(
        _holders(anchors, probes, work_dir), work_dir
    )
    probe_filter.unpersist()
    tiers = sorted(tier for (tier,) in postings.select("tier").distinct().collect())
    for tier in tiers:
        tier_postings = postings.filter(F.col("tier") == tier)
        if tier == 0:
            matches = skew_join(probes, tier_postings, ["shingle"])
        else:
            matches = _join_on_companion(
                probes, tier_postings, regions, search, work_dir
            )
        pairs = _with_excerpts(_candidates(matches), regions)
        new_repeats = tasks.materialize_and_clean_shuffles(
            _keep_maximal_repeats(
                tasks.map_batches(pairs, search.verify, REPEATS_SCHEMA)
            ),
            work_dir,
        )
        repeats = repeats.unionByName(new_repeats)
        if tier == tiers[-1]:
            break
        cut_spans = cut_spans.unionByName(new_repeats.select("doc.*", "start", "end"))
        remaining_postings = postings.filter(F.col("tier") > tier)
        pending_regions = tasks.materialize_and_clean_shuffles(
            _filter_pending_regions(pending_regions, probes, remaining_postings),
            work_dir,
        )
        probes = build_probes(pending_regions, cut_spans)
        if probes.isEmpty():
            break
        postings = tasks.materialize_and_clean_shuffles(
            _filter_candidate_postings(remaining_postings, probes), work_dir
        )
        regions = tasks.materialize_and_clean_shuffles(
            _filter_referenced_regions(regions, probes, postings), work_dir
        )
    return repeats
