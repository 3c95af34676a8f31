"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) of sets of word shingles.

Each round hashes every element to a bin and a value, and a bin keeps the minimum value from its
earliest round. A sketch is complete once all its bins are filled, which takes O(n + t log t) hashes
for t bins, versus n * t for t separate min-hashes. If t rounds are not enough, round t + b assigns
every element to bin b, so no bin stays empty. Two sets match in a bin with probability equal to
their Jaccard similarity, and the number of matching bins obeys the same Chernoff bounds as
independent hashes.
"""

import numpy as np
import pyarrow as pa

from starwright.llm.words import (
    WordBatch,
    sizes_to_offsets,
    hash_ngrams,
    mix,
    hash_seeds,
)

EMPTY_BIN = np.uint64(2**64 - 1)

# Each value stores its round number in the high bits and a hash in the rest.
_ROUND_BITS = 12
MAX_BINS = 2 ** (_ROUND_BITS - 1) - 1
# Multiple rounds are batched into one step, up to this many hashes.
_HASHES_PER_STEP = 1 << 16


def hash_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus the count per text."""
    shingles, counts = WordBatch(texts).shingles(shingle_size)
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    return shingles[is_run_start[:-1]], np.diff(
        sizes_to_offsets(is_run_start[:-1])[offsets]
    )


def compute_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one row of `n_bins` values per set. An empty set's row is all `EMPTY_BIN`."""
    if not 0 < n_bins <= MAX_BINS:
        raise ValueError(f"a sketch can't have {n_bins} bins")
    sketches = np.full((len(set_sizes), n_bins), EMPTY_BIN)
    round_seeds = hash_seeds(2 * n_bins)
    width = np.uint64(n_bins)
    shift = np.uint64(32)
    pending, next_round = np.flatnonzero(set_sizes), 0
    while len(pending):
        step = max(_HASHES_PER_STEP // len(elements), 1)
        rounds = np.arange(
            next_round, min(next_round + step, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix(elements ^ round_seeds[rounds])
        bin_indices = np.where(
            rounds < width, (hashes << shift >> shift) * width >> shift, rounds - width
        )
        values = rounds << np.uint64(64 - _ROUND_BITS) | hashes >> np.uint64(
            _ROUND_BITS
        )
        flat_indices = np.repeat(
            pending * n_bins, set_sizes[pending]
        ) + bin_indices.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        has_empty_bins = (sketches[pending] == EMPTY_BIN).any(axis=1)
        elements = elements[np.repeat(has_empty_bins, set_sizes[pending])]
        pending = pending[has_empty_bins]
        next_round = next_round + step
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each sketch's `n_bands` equal-width LSH bands to keys, using a distinct seed per band."""
    band_width = sketches.shape[1] // n_bands
    keys = hash_ngrams(
        sketches.ravel(), np.arange(0, sketches.size, band_width), band_width
    )
    return keys.reshape(-1, n_bands) ^ hash_seeds(n_bands)
