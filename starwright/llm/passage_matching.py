"""Vectorised verification of candidate passages, over batches of (target, source) excerpt pairs."""

import copy
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starwright.llm.words import (
    GOLDEN_RATIO_64,
    WordBatch,
    sizes_to_offsets,
    run_start_mask,
    mix,
    expand_ranges,
)

_UNMATCHED = -1
_STEPS_PER_PRUNE = 8
_WORDS_AT_ONCE = 2**18


class Excerpts:
    """The excerpts on one side of a batch of pairs. Shingles and windows are indexed by first word."""

    def __init__(self, texts: pa.Array, shingle_words: int, window_words: int):
        self.words = WordBatch(texts)
        self.shingle_words = shingle_words
        self.window_words = window_words
        self.length = window_words - shingle_words + 1
        self.shingles = self.words.grams(shingle_words)

    def cut(
        self, starts: np.ndarray, ends: np.ndarray, shingles: np.ndarray
    ) -> "Excerpts":
        """Slice the word ranges [start, end) into new excerpts, with values taken from `shingles`.

        Byte offsets remain relative to the start of the original excerpt.
        """
        sliced = copy.copy(self)
        original_words = self.words
        sliced.words = words = copy.copy(original_words)
        words.counts, words.first = ends - starts, sizes_to_offsets(ends - starts)
        indices = expand_ranges(starts, words.counts)
        words.starts, words.ends = (
            original_words.starts[indices],
            original_words.ends[indices],
        )
        words.offsets, sliced.shingles = (
            original_words.offsets[original_words.text_of(starts)],
            shingles[indices],
        )
        return sliced

    def starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words that fits within its excerpt."""
        return expand_ranges(
            self.words.first[:-1], np.maximum(self.words.counts - size + 1, 0)
        )

    def slack(self, percent: int) -> int:
        """Return the maximum number of unmatched shingles per window at `percent` similarity."""
        return min(self.length * (100 - percent) // (100 + percent), self.length - 1)

    def window_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the rolling sum of per-shingle `values` over the window starting at each word."""
        padding = np.zeros(self.length, values.dtype)
        prefix_sums = np.cumsum(np.concatenate([padding[:1], values, padding[1:]]))
        return prefix_sums[self.length :] - prefix_sums[: -self.length]

    def place(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map the shingle ranges [first, last] to an excerpt index and byte offsets within it."""
        words = self.words
        excerpt_idx = words.text_of(first)
        start = words.starts[first]
        end = words.ends[last + self.shingle_words - 1]
        return (
            excerpt_idx,
            start - words.offsets[excerpt_idx],
            end - words.offsets[excerpt_idx],
        )

    def keys(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `hashes` of n-grams of `size` words, salted per pair, and their start indices."""
        starts = self.starts(size)
        counts = np.maximum(self.words.counts - size + 1, 0)
        salts = np.arange(len(counts), dtype=np.uint64) * GOLDEN_RATIO_64
        return hashes[starts] + np.repeat(salts, counts), starts

    def sorted_keys(
        self, hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `keys` sorted by key, then start. Two unstable sorts are faster than a stable one."""
        keys, starts = self.keys(hashes, size)
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) * len(hashes)
        return keys, np.sort(ranks + starts[order]) - ranks


def _pair_occurrences(
    target: tuple, source: tuple, n_positions: int, reuse: bool
) -> np.ndarray:
    """Match each key's n-th occurrence to its n-th in the source, falling back to the last if `reuse`."""
    (keys, starts), (source_keys, source_starts) = target, source
    low, high = (np.searchsorted(source_keys, keys, side) for side in ("left", "right"))
    source_idx = low + np.arange(len(keys)) - np.searchsorted(keys, keys)
    has_match = (low if reuse else source_idx) < high
    matches = np.full(n_positions, _UNMATCHED)
    matches[starts[has_match]] = source_starts[
        np.minimum(source_idx, high - 1)[has_match]
    ]
    return matches


def _summarise_runs(
    positions: np.ndarray, matches: np.ndarray, breaks: np.ndarray
) -> np.ndarray:
    """Aggregate the runs between `breaks` into rows: min/max position, min/max match, and count."""
    run_starts = np.flatnonzero(np.append(True, breaks))[: len(positions)]
    bounds = [
        reducer.reduceat(values, run_starts)
        for values in (positions, matches[positions])
        for reducer in (np.minimum, np.maximum)
    ]
    return np.stack([*bounds, np.diff(run_starts, append=len(positions))])


def coverage_mask(
    firsts: np.ndarray, lasts: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return a mask of the positions covered by any of the closed intervals [first, last]."""
    deltas = np.bincount(firsts, minlength=n_positions + 1) - np.bincount(
        lasts + 1, minlength=n_positions + 1
    )
    return np.cumsum(deltas[:n_positions]) > 0


def _find_similar_subruns(
    positions: np.ndarray,
    matches: np.ndarray,
    run_sizes: np.ndarray,
    window_length: int,
    percent: int,
) -> np.ndarray:
    """Find overlapping subruns that meet the threshold, in runs of `run_sizes` matched `positions`.

    A subrun is extended from every position by up to two window lengths of matches, enough to span
    any gap between two windows of a run. Subruns covered by their neighbours are dropped.
    """
    run_ends = np.repeat(np.cumsum(run_sizes), run_sizes)
    source_positions = matches[positions]
    subruns = np.zeros((5, len(positions)), np.int64)
    # A subrun that spans a window cannot meet the similarity threshold with fewer matches.
    min_matches = percent * window_length // 100
    firsts = np.flatnonzero(np.arange(len(positions)) + min_matches <= run_ends)
    low = high = source_positions[firsts]
    for n_matches in range(1, min(2 * window_length, run_sizes.max(initial=0)) + 1):
        if n_matches > min_matches:
            in_bounds = firsts + n_matches <= run_ends[firsts]
            firsts = firsts[in_bounds]
            low = low[in_bounds]
            high = high[in_bounds]
        lasts = firsts + (n_matches - 1)
        low = np.minimum(low, source_positions[lasts])
        high = np.maximum(high, source_positions[lasts])
        if n_matches >= min_matches:
            extended = np.stack(
                [
                    *positions[[firsts, lasts]],
                    low,
                    high,
                    np.full(len(firsts), n_matches),
                ]
            )
            accepted = _is_repeat(extended, window_length, percent)
            subruns[:, firsts[accepted]] = extended[:, accepted]
    subruns = subruns[:, subruns[4] > 0]
    subruns = subruns[:, np.diff(np.maximum.accumulate(subruns[1]), prepend=-1) > 0]
    last_overlapping = np.searchsorted(subruns[0], subruns[1], "right") - 1
    selected, i = [], 0
    while i < subruns.shape[1]:
        selected.append(i)
        i = max(i + 1, last_overlapping[i])
    return subruns[:, selected]


def _union_sizes(runs: np.ndarray) -> np.ndarray:
    return (runs[1] - runs[0] + 1) + (runs[3] - runs[2] + 1) - runs[4]


def _is_repeat(runs: np.ndarray, window_length: int, percent: int) -> np.ndarray:
    return (runs[1] - runs[0] + 1 >= window_length) & (
        100 * runs[4] >= percent * _union_sizes(runs)
    )


def _merge_matching_windows(
    target: Excerpts, matched: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the windows with enough `matched` shingles, those shingles' positions, and run breaks."""
    windows = target.starts(target.window_words)
    match_counts = target.window_sums(matched.astype(np.int64))[windows]
    windows = windows[target.length - match_counts <= target.slack(percent)]
    covered = coverage_mask(windows, windows + target.length - 1, len(matched))
    positions = np.flatnonzero(covered & matched)
    return windows, positions, np.diff(np.cumsum(~covered)[positions]) > 0


def find_candidate_repeats(
    target: Excerpts, known: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the windows and a mask of the words that could match a source with all `known` shingles."""
    windows, positions, breaks = _merge_matching_windows(target, known, percent)
    firsts, lasts = _summarise_runs(positions, np.arange(len(known)), breaks)[:2]
    long_enough = lasts - firsts + 1 >= target.length
    return windows, coverage_mask(
        firsts[long_enough], lasts[long_enough] + target.shingle_words - 1, len(known)
    )


def _find_similar_runs(
    target: Excerpts, matches: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Merge matching windows into trimmed runs, splitting runs below the similarity threshold."""
    window_length = target.length
    _, positions, breaks = _merge_matching_windows(
        target, matches != _UNMATCHED, percent
    )
    runs = _summarise_runs(positions, matches, breaks)
    accepted = _is_repeat(runs, window_length, percent)
    needs_split = ~accepted & (runs[1] - runs[0] + 1 >= window_length)
    split_positions = positions[np.repeat(needs_split, runs[4])]
    subruns = _find_similar_subruns(
        split_positions, matches, runs[4, needs_split], window_length, percent
    )
    runs = np.concatenate([runs[:, accepted], subruns], axis=1)
    return runs[:4], runs[4] / _union_sizes(runs)


def _numbered(
    target: Excerpts, source: Excerpts
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Dictionary-encode both sides' shingles as dense integer codes, starting at 0 in each pair.

    Also returns each pair's number of distinct codes and the size of its multiset intersection.
    """
    (keys, starts), (source_keys, source_starts) = (
        side.keys(side.shingles, side.shingle_words) for side in (target, source)
    )
    # Run-length encode the shingles so that consecutive duplicates are sorted only once.
    run_starts, source_run_starts = (
        np.flatnonzero(run_start_mask(side_keys)) for side_keys in (keys, source_keys)
    )
    run_lengths = np.diff(run_starts, append=len(keys)), np.diff(
        source_run_starts, append=len(source_keys)
    )
    all_keys = np.append(keys[run_starts], source_keys[source_run_starts])
    distinct, key_ids = np.unique(all_keys, return_inverse=True)
    key_ids = np.split(key_ids, [len(run_starts)])
    pair_idx = np.empty(len(distinct), np.int64)
    codes = np.empty(len(distinct), np.int32)
    pair_idx[key_ids[0]] = target.words.text_of(starts[run_starts])
    pair_idx[key_ids[1]] = source.words.text_of(source_starts[source_run_starts])
    vocab_sizes = np.bincount(pair_idx, minlength=len(target.words.counts))
    pair_order = np.sort(pair_idx << 32 | np.arange(len(pair_idx))) & (2**32 - 1)
    codes[pair_order] = expand_ranges(np.zeros_like(vocab_sizes), vocab_sizes)
    encoded = [np.zeros(len(side.shingles), np.int32) for side in (target, source)]
    for side, positions, ids, lengths in zip(
        encoded, (starts, source_starts), key_ids, run_lengths, strict=True
    ):
        side[positions] = np.repeat(codes[ids], lengths)
    counts = (
        np.bincount(ids, lengths, len(distinct))
        for ids, lengths in zip(key_ids, run_lengths, strict=True)
    )
    return (
        encoded,
        vocab_sizes,
        np.bincount(pair_idx, np.minimum(*counts), len(vocab_sizes)),
    )


def match_alignments(
    target: Excerpts,
    source: Excerpts,
    target_bounds: np.ndarray,
    source_bounds: np.ndarray,
    percent: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matching passages in chunks, for pairs with any number of candidate alignments.

    An alignment is a column of `target_bounds` and of `source_bounds`, holding the start, anchor
    and exclusive end word indices. Yields the pair index, the target and source byte offsets, and
    the similarity. Words are tokenised and hashed once, however many alignments include them. Pairs
    that share too few shingles to match a single window are skipped.
    """
    encoded, vocab_sizes, n_shared = _numbered(target, source)
    may_match = n_shared[
        target.words.text_of(target_bounds[0])
    ] >= target.length - target.slack(percent)
    target_bounds = target_bounds[:, may_match]
    source_bounds = source_bounds[:, may_match]
    chunk_ids = (
        np.cumsum(
            target_bounds[2] - target_bounds[0] + source_bounds[2] - source_bounds[0]
        )
        // _WORDS_AT_ONCE
    )
    for chunk_start, chunk_end in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)), len(chunk_ids)]
    ):
        pair_idx = target.words.text_of(target_bounds[0, chunk_start:chunk_end])
        code_offsets = (1 + sizes_to_offsets(vocab_sizes[pair_idx])).astype(np.int32)
        sides, anchors = [], []
        for excerpts, bounds, shingles in zip(
            (target, source), (target_bounds, source_bounds), encoded
        ):
            start, anchor, end = bounds[:, chunk_start:chunk_end]
            side = excerpts.cut(start, end, shingles)
            side.shingles += np.repeat(code_offsets[:-1], side.words.counts)
            sides.append(side)
            anchors.append(side.words.first[:-1] + anchor - start)
        runs, similarities = _match_aligned(*sides, *anchors, code_offsets[-1], percent)
        alignment_idx, *target_span = sides[0].place(*runs[:2])
        yield pair_idx[alignment_idx], *target_span, *sides[1].place(*runs[2:])[
            1:
        ], similarities


def _match_aligned(
    target: Excerpts,
    source: Excerpts,
    anchors: np.ndarray,
    source_anchors: np.ndarray,
    n_codes: int,
    percent: int,
) -> tuple[np.ndarray, ...]:
    """Return passages and similarities, as in `match_passages`, for pairs aligned at their anchors.

    Shingles are positive codes below `n_codes`, disjoint between pairs. Each is greedily matched to
    the nearest available source shingle with the same code, so repetitive text on either side
    doesn't shift matches away from the passage. A shingle stays unmatched if none is available.
    """
    n_positions = len(target.shingles)
    shingle_words = target.shingle_words
    codes = target.shingles
    available_counts = np.bincount(
        source.shingles[source.starts(shingle_words)], minlength=n_codes
    )
    in_source = np.zeros(n_positions, bool)
    in_source[target.starts(shingle_words)] = True
    in_source &= (available_counts > 0).take(codes)
    pending = np.flatnonzero(
        in_source & find_candidate_repeats(target, in_source, percent)[1]
    )
    matches = np.full(n_positions, _UNMATCHED)
    is_available = np.ones(len(source.shingles), bool)
    word_to_pair = np.repeat(np.arange(len(anchors)), target.words.counts)
    shifts = source_anchors - anchors
    bounds = source.words.first
    radius = 2 * target.length
    # Each offset needs one lookup in the available shingles; only its few hits are checked further.
    available_codes = np.pad(source.shingles, 2 * radius + 1)
    aligned = (
        np.clip(
            pending + shifts[word_to_pair[pending]],
            -radius - 1,
            len(is_available) + radius,
        )
        + radius
        + 1
    )
    pending_codes = target.shingles[pending]
    for step, offset in enumerate(sorted(range(-radius, radius + 1), key=abs)):
        hits = pending[
            available_codes[radius + offset :].take(aligned) == pending_codes
        ]
        pair_idx = word_to_pair[hits]
        source_idx = hits + shifts[pair_idx] + offset
        valid = np.flatnonzero(
            (source_idx >= bounds[pair_idx])
            & (source_idx <= bounds[pair_idx + 1] - shingle_words)
        )
        valid = valid[
            is_available[source_idx[valid]] & (matches[hits[valid]] == _UNMATCHED)
        ]
        hits, source_idx = hits[valid], source_idx[valid]
        (
            matches[hits],
            is_available[source_idx],
            available_codes[source_idx + 2 * radius + 1],
        ) = (source_idx, False, 0)
        np.subtract.at(available_counts, codes[hits], 1)
        if step % _STEPS_PER_PRUNE == 0:
            is_active = (matches[pending] == _UNMATCHED) & (
                available_counts.take(pending_codes) > 0
            )
            pending = pending[is_active]
            aligned = aligned[is_active]
            pending_codes = pending_codes[is_active]
    return _find_similar_runs(target, matches, percent)


def match_passages(
    target: Excerpts, source: Excerpts, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the passages of each target excerpt with an exact or near duplicate in its source.

    Returns their shingle ranges as rows of target first, target last, source first and source last;
    their multiset Jaccard similarities; and the windows with no exact match in the source.
    """
    n_positions = len(target.shingles)
    window_length = target.length
    sides = (
        side.sorted_keys(side.shingles, side.shingle_words) for side in (target, source)
    )
    runs, similarities = _find_similar_runs(
        target, _pair_occurrences(*sides, n_positions, reuse=False), percent
    )
    sides = (
        side.sorted_keys(side.window_sums(side.shingles), side.window_words)
        for side in (target, source)
    )
    matches = _pair_occurrences(*sides, n_positions, reuse=True)
    in_runs = coverage_mask(runs[0], runs[1] - window_length + 1, n_positions)
    uncovered = np.flatnonzero((matches != _UNMATCHED) & ~in_runs)
    breaks = (np.diff(uncovered) > 1) | (
        np.abs(np.diff(matches[uncovered])) > window_length
    )
    exact_runs = _summarise_runs(uncovered, matches, breaks)[:4] + np.array(
        [[0], [window_length - 1]] * 2
    )
    windows = target.starts(target.window_words)
    return (
        np.concatenate([runs, exact_runs], axis=1),
        np.concatenate([similarities, np.ones(exact_runs.shape[1])]),
        windows[matches[windows] == _UNMATCHED],
    )


def fingerprint_windows(excerpts: Excerpts, windows: np.ndarray) -> list[np.ndarray]:
    """Return a 128-bit fingerprint of each window's shingles, as two 64-bit halves."""
    return [
        excerpts.window_sums(h)[windows]
        for h in (excerpts.shingles, mix(excerpts.shingles))
    ]
