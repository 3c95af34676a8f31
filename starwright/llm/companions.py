"""Reduce join fan-out for frequent probes by adding a second shingle to the join key.

A matching passage that removes a new word must cover that word and be at least one window long.
In either case it extends some distance from the probe, with only short gaps. Its source therefore
contains one of the few shingles at that distance, called the probe's companions. Joining on both
shingles avoids pairing a text that starts with common boilerplate with every copy of that
boilerplate, without missing any source.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm import shingle_counts
from starwright.llm.passage_matching import Excerpts
from starwright.llm.words import sizes_to_offsets, run_start_mask, expand_ranges

_PLACES_AT_ONCE = 2**11


def _find_adjacent_marks(
    marks: np.ndarray, places: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest marks before and at or after each position, or -/+ `sentinel` if none."""
    padded = np.concatenate([[-sentinel], marks, [sentinel]])
    indices = np.searchsorted(marks, places)
    return padded[indices], padded[indices + 1]


def _find_shingles_in_ranges(
    excerpts: Excerpts,
    places: np.ndarray,
    candidates: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (index into `places`, shingle) for `candidates` in each [low, high] of the same excerpt."""
    excerpt_ids = excerpts.words.text_of(places)
    word_offsets = excerpts.words.first
    starts = np.searchsorted(candidates, np.maximum(lows, word_offsets[excerpt_ids]))
    sizes = np.maximum(
        np.searchsorted(
            candidates, np.minimum(highs + 1, word_offsets[excerpt_ids + 1])
        )
        - starts,
        0,
    )
    return (
        np.repeat(np.arange(len(places)), sizes),
        excerpts.shingles[candidates[expand_ranges(starts, sizes)]],
    )


def _deduplicate_pairs(
    indices: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([shingles, indices])
    order = order[run_start_mask(indices[order], shingles[order])]
    return indices[order], shingles[order].view(np.int64)


def find_probe_companions(
    excerpts: Excerpts,
    probes: np.ndarray,
    target_words: np.ndarray,
    is_usable: np.ndarray,
    slack: int,
) -> pa.ListArray:
    """Return each probe's companions for passages of usable shingles that remove a target word.

    Companions are taken at the nearest of `target_words` on either side. If the probe contains a
    target word, they are taken around a span just too short to be a passage, centred on the usable
    shingles adjacent to the probe.
    """
    shingle_size = excerpts.shingle_words
    length = excerpts.length
    sentinel = len(is_usable) + excerpts.window_words
    gaps = _find_adjacent_marks(np.flatnonzero(~is_usable), probes, sentinel)
    midpoint = (np.maximum(gaps[0], -1) + gaps[1]) // 2
    span_start = np.clip(midpoint - length // 2, probes - length + 1, probes - 1)
    prev_word, next_word = _find_adjacent_marks(target_words, probes, sentinel)
    left, right = np.where(
        next_word < probes + shingle_size,
        [span_start, span_start + length],
        [prev_word, next_word - shingle_size + 1],
    )
    candidates = np.flatnonzero(is_usable)
    max_gap = 2 * slack
    pairs_by_side = (
        _find_shingles_in_ranges(excerpts, probes, candidates, start, start + max_gap)
        for start in (left - max_gap, right)
    )
    probe_indices, shingles = _deduplicate_pairs(
        *map(np.concatenate, zip(*pairs_by_side, strict=True))
    )
    offsets = sizes_to_offsets(
        np.bincount(probe_indices, minlength=len(probes))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, shingles)


def build_companion_filter(probes: DataFrame) -> np.ndarray:
    """Build a bitset filter of each `companion`, alone and combined with its probe's `shingle`."""
    pair_hash = F.shiftleft("shingle", 1).bitwiseXOR(F.col("companion"))
    filter_keys = F.explode(F.array("companion", pair_hash))
    return shingle_counts.build_shingle_filter(
        probes.select(filter_keys.alias("shingle"))
    )


def find_posting_companions(
    excerpts: Excerpts, postings: np.ndarray, companion_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (posting index, nearby shingle) pairs that pass `companion_filter`."""
    # An alignment spans two windows on either side, and a matching shingle may be two more away.
    radius = 4 * excerpts.length
    candidates = excerpts.starts(excerpts.shingle_words)
    candidates = candidates[
        shingle_counts.passes(excerpts.shingles[candidates], companion_filter)
    ]
    for batch_start in range(0, len(postings), _PLACES_AT_ONCE):
        batch = postings[batch_start : batch_start + _PLACES_AT_ONCE]
        indices, nearby_shingles = _find_shingles_in_ranges(
            excerpts, batch, candidates, batch - radius, batch + radius
        )
        passes_filter = shingle_counts.passes(
            (excerpts.shingles[batch] << 1)[indices] ^ nearby_shingles, companion_filter
        )
        yield _deduplicate_pairs(
            batch_start + indices[passes_filter], nearby_shingles[passes_filter]
        )
