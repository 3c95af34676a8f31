"""Vectorized word tokenization and hashing for batches of texts, using NumPy."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def build_translation_table(separator_pattern: bytes, lower_case: bool = True) -> bytes:
    """Build a byte table that optionally lowercases A-Z, then maps separators to spaces."""
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if lower_case else table)


WHITESPACE_PATTERN = rb"[\x20\x09-\x0D]"
LOWERCASE_WORD_TABLE = build_translation_table(WHITESPACE_PATTERN)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_seeds(count: int) -> np.ndarray:
    """Return fixed seeds that make `mix(values ^ seed)` a family of independent hash functions."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return is_run_start


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Invalid UTF-8 is preserved and nulls become empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class WordBatch:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    `table` comes from `build_translation_table`. A word is a run of non-space bytes after
    translation. If the byte table `char_classes` is given, a word also ends where the character
    class changes; the space must have its own class. Word `i` is `data[starts[i]:ends[i]]`. Text
    `t` begins at byte `offsets[t]` and has `counts[t]` words, starting at index `first[t]`.
    """

    def __init__(
        self,
        texts: pa.Array,
        table: bytes = LOWERCASE_WORD_TABLE,
        char_classes: bytes | None = None,
    ):
        self.texts = as_bytes(texts)
        self.data = b" ".join([*self.texts, b" " * 8]).translate(table)
        self.offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in self.texts], np.int64)
        )
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        if char_classes is None:
            boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
            self.starts = boundaries[::2]
            self.ends = boundaries[1::2]
        else:
            class_ids = np.frombuffer(
                (b" " + self.data).translate(char_classes), np.uint8
            )
            boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1])
            start_indices = np.flatnonzero(in_word[boundaries])
            self.starts = boundaries[start_indices]
            self.ends = boundaries[start_indices + 1]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spelled(self, start: int, count: int) -> list[bytes]:
        """Return `count` normalized words, beginning at word index `start`."""
        return self.data[self.starts[start] : self.ends[start + count - 1]].split()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each whole word, computed eight bytes at a time."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        first_chunk = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix(first_chunk + sizes.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams that overrun their text are invalid."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-offset] += self.hashes[offset:]
        return mix(ngram_hashes)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `n`-word shingles in text order, and the count per text.

        A text with at least one but fewer than `n` words is treated as a single shingle.
        """
        shingle_counts = np.minimum(self.counts, np.maximum(self.counts - n + 1, 1))
        ngram_hashes = self.grams(n)
        for word_count in range(1, n):
            short_text_starts = self.first[:-1][self.counts == word_count]
            ngram_hashes[short_text_starts] = hash_ngrams(
                self.hashes, short_text_starts, word_count
            )
        return (
            ngram_hashes[expand_ranges(self.first[:-1], shingle_counts)],
            shingle_counts,
        )


def hash_ngrams(
    hashes: np.ndarray,
    starts: np.ndarray,
    n: int,
    multiplier: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Combine `n` consecutive hashes into one n-gram hash for each index in `starts`."""
    combined = hashes[starts]
    for offset in range(1, n):
        combined = combined * multiplier + hashes[starts + offset]
    return mix(combined)
