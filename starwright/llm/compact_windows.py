"""Compact windows (Peng, Wang and Deng, 2023): group all passages of a text by their min-hash.

The root of the Cartesian tree over a text's token hashes is their minimum, and its subtrees are the
trees of the tokens on either side. Every passage that includes a node's token and stays within its
subtree has that token as its min-hash. Only subtrees of at least t tokens contain passages of
length t, and a text of n tokens is expected to have about 2n / t such subtrees.
"""

import numpy as np

_LOW_32_MASK = np.uint64(2**32 - 1)
# Positions are scrambled by an odd multiplier, so that ties split a run of equal tokens evenly.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def find_large_subtrees(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_length: int
) -> np.ndarray:
    """Return (start, root, end) for each subtree with at least `min_length` tokens.

    `starts` and `ends` delimit the texts. All trees in a batch are built together, level by level.
    """
    tie_breakers = (
        np.arange(len(hashes) + 1, dtype=np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & _LOW_32_MASK
    )
    priorities = np.append(hashes, _LOW_32_MASK) & ~_LOW_32_MASK | tie_breakers
    nodes = [np.empty((0, 3), np.int64)]
    subtrees = np.column_stack([starts, ends])
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= min_length]):
        min_priorities = np.minimum.reduceat(priorities, subtrees.ravel())[::2]
        roots = (
            min_priorities * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).view(np.int64)
        starts, ends = subtrees.T
        nodes.append(np.column_stack([starts, roots, ends]))
        subtrees = np.column_stack([starts, roots, roots + 1, ends]).reshape(-1, 2)
    return np.concatenate(nodes)


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (min-hash, first start, last start) per run of `length`-token passages sharing a min-hash.

    Windows are sorted and cover every passage exactly once. Adjacent windows with the same hash are
    merged, so the result doesn't depend on tie-breaking.
    """
    nodes = find_large_subtrees(hashes, starts, ends, length)
    starts, roots, ends = nodes[np.argsort(nodes[:, 1])].T
    first_starts = np.maximum(starts, roots - length + 1)
    last_starts = np.minimum(roots, ends - length)
    min_hashes = hashes[roots]
    is_boundary = np.ones(len(roots) + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        first_starts[1:] != last_starts[:-1] + 1
    )
    return (
        min_hashes[is_boundary[:-1]],
        first_starts[is_boundary[:-1]],
        last_starts[is_boundary[1:]],
    )
