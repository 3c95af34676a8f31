"""Byte-level BPE as a tree reduction: encodings form a monoid, so halves are encoded and joined.

Two tokens are compatible if re-encoding their concatenated bytes yields the same two tokens. A
token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible: the
first merge to cross a token boundary in the full sequence would also be the first to cross it in
that pair alone.

Two encodings are therefore joined by re-encoding a window around their boundary. If the window's
first and last tokens are unchanged, every adjacent pair comes from one of three valid encodings,
and nothing outside the window can change. Otherwise the window expands on the side that changed.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.vocabulary import broadcast_ranks, pretokenize
from starwright.llm.words import sizes_to_offsets, expand_ranges, slice_bytes

_LEAF_BYTES, _LEAF_TOKENS = 4, 256
# Windows up to this many bytes use vectorized merging; longer ones need a heap to stay O(n log n).
_SHORT_WINDOW = 32
# Only periodic text produces windows with more tokens than this, and a few bulk merges shrink them.
_LONG_WINDOW, _BULK_MERGES = 512, 64
_INSIDE, _NO_MERGE = -1, np.iinfo(np.int32).max


def _get_bytes_and_offsets(
    strings: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of an unsliced array and the offsets of its strings."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2], np.uint8), offsets


class Encoder:
    """BPE encoder that matches tiktoken's output for the given vocabulary `ranks`.

    All distinct pieces in a batch are reduced together, one tree level per vectorized step.
    Encodings are stored in a byte-aligned array, with each token's id at its first byte's offset.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(ranks.keys(), pa.large_binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._sizes = np.zeros(self._ids.max() + 1, np.int64)
        self._sizes[self._ids] = pc.binary_length(self._tokens)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(merges.keys(), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `_NO_MERGE` if there is none."""
        pairs = left << 32 | right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_in_bulk(self, ids: np.ndarray) -> np.ndarray:
        """Shrink a long window by repeatedly applying all lowest-rank merges at once.

        This is equivalent to merging sequentially unless a merge enables one of even lower rank,
        in which case bulk merging stops.
        """
        merges = self._merges(ids[:-1], ids[1:])
        for _ in range(_BULK_MERGES):
            if len(ids) <= _LONG_WINDOW or (rank := merges.min()) == _NO_MERGE:
                break
            pos = np.flatnonzero(merges == rank)
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = pos[(pos - run_starts) % 2 == 0]
            merged_ids = np.delete(ids, pos + 1)
            merged_ids[pos - np.arange(len(pos))] = rank
            merges = self._merges(merged_ids[:-1], merged_ids[1:])
            intermediate_merges = self._merges(rank, ids[pos[pos + 2 < len(ids)] + 2])
            if (merges < rank).any() or (intermediate_merges < rank).any():
                break
            ids = merged_ids
        return ids

    def _merge_long(self, data: bytes) -> list[int]:
        """Run standard BPE with a heap: merge the lowest-rank adjacent pair, leftmost first."""
        ids = self._merge_in_bulk(self._byte_ids[np.frombuffer(data, np.uint8)])
        size = len(ids)
        offsets = sizes_to_offsets(self._sizes[ids]).tolist()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def get_rank(start: int, end: int) -> int | None:
            return self._ranks.get(data[offsets[start] : offsets[end]])

        def push_candidate(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := get_rank(start, end)) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if middle and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
                push_candidate(prev_pos[start], end)
                push_candidate(start, next_pos[end])
        return [get_rank(pos, next_pos[pos]) for pos in range(size) if next_pos[pos]]

    def _merge(
        self, windows: pa.LargeBinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode the windows, yielding (window indices, id matrix) batches of equal token count.

        Windows with n tokens form a matrix, and one vectorized step applies each row's lowest-rank
        merge. A row then moves to the matrix for n - 1 tokens, or is yielded if it cannot merge.
        """
        data, offsets = _get_bytes_and_offsets(windows)
        sizes = np.diff(offsets)
        for index in np.flatnonzero(sizes > _SHORT_WINDOW):
            yield np.array([index]), np.array(
                [self._merge_long(windows[index].as_py())]
            )
        max_width = min(sizes.max(), _SHORT_WINDOW)
        indices = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            unmerged = self._byte_ids[
                data[offsets[new_indices, None] + np.arange(width)]
            ]
            indices = np.concatenate([indices, new_indices])
            ids = np.concatenate([ids, unmerged])
            if width == 1:
                break
            merged = self._merges(ids[:, :-1], ids[:, 1:])
            pos = merged.argmin(axis=1)
            best = np.arange(len(ids)), pos
            done = merged[best] == _NO_MERGE
            yield indices[done], ids[done]
            ids = np.where(np.arange(width - 1) < pos[:, None], ids[:, :-1], ids[:, 1:])
            ids[best] = merged[best]
            indices, ids = indices[~done], ids[~done]
        yield indices, ids

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        """Encode disjoint windows of `data`, processing each distinct window only once."""
        with_gaps = slice_bytes(data, np.column_stack([starts, ends]).ravel())
        windows = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
        indices, matrices = zip(*self._merge(windows.dictionary), strict=True)
        heights, widths = np.array([ids.shape for ids in matrices]).T
        flat_ids = np.concatenate([ids.ravel() for ids in matrices])
        encodings = pa.ListArray.from_arrays(
            sizes_to_offsets(np.repeat(widths, heights)), flat_ids
        )
        return encodings.take(np.argsort(np.concatenate(indices))[windows.indices])

    def _place(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, new_ids: np.ndarray
    ):
        """Overwrite the windows of `ids` from `starts` to `ends` with `new_ids`, in order."""
        byte_positions = expand_ranges(starts, ends - starts)
        ids[byte_positions] = _INSIDE
        ids[byte_positions[sizes_to_offsets(self._sizes[new_ids])[:-1]]] = new_ids

    def _join(self, data: np.ndarray, ids: np.ndarray, nodes: np.ndarray) -> None:
        """Join the encoded halves of each node, given as (start, split, end) offsets in `data`."""
        offsets = np.append(np.flatnonzero(ids != _INSIDE), len(ids))
        nodes = np.searchsorted(offsets, nodes)
        radius = np.ones((2, nodes.shape[1]), np.int64)
        while nodes.size:
            start, split, end = nodes
            low = np.maximum(split - radius[0], start)
            high = np.minimum(split + radius[1], end)
            reencoded = self._windows(data, offsets[low], offsets[high])
            new_ids = reencoded.values.to_numpy()
            bounds = reencoded.offsets.to_numpy()
            left = (low == start) | (new_ids[bounds[:-1]] == ids[offsets[low]])
            right = (high == end) | (new_ids[bounds[1:] - 1] == ids[offsets[high - 1]])
            stable = left & right
            stable_ids = reencoded.filter(stable).flatten().to_numpy()
            self._place(ids, offsets[low[stable]], offsets[high[stable]], stable_ids)
            nodes = nodes[:, ~stable]
            radius = (radius << ~np.stack([left, right]))[:, ~stable]

    def _reduce(self, data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
        """Encode each piece in chunks of `width` bytes and return the byte-aligned id array."""
        counts = -(-np.diff(offsets) // width)
        starts = np.repeat(offsets[:-1], counts) + width * expand_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.append(starts[1:], offsets[-1])
        if width <= _LEAF_BYTES:
            ids = np.empty(offsets[-1], np.int32)
            self._place(
                ids, starts, ends, self._windows(data, starts, ends).values.to_numpy()
            )
            return ids
        ids = self._reduce(data, offsets, width // 2)
        splits = starts + width // 2
        self._join(data, ids, np.stack([starts, splits, ends])[:, splits < ends])
        return ids

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each piece's token ids. An exact vocabulary match overrides the merge result."""
        data, offsets = _get_bytes_and_offsets(pieces)
        ids = self._reduce(
            data, offsets, 1 << int(np.diff(offsets).max() - 1).bit_length()
        )
        vocab_indices = pc.index_in(pieces, self._tokens)
        matched_pieces = pc.indices_nonzero(vocab_indices.is_valid()).to_numpy()
        matched_ids = self._ids[vocab_indices.drop_null().to_numpy()]
        self._place(
            ids, offsets[matched_pieces], offsets[matched_pieces + 1], matched_ids
        )
        token_offsets = np.flatnonzero(ids != _INSIDE)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids[token_offsets]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by concatenating its pieces' ids, since merges never span pieces."""
        pieces, text_offsets = pretokenize(texts)
        if not len(pieces):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        distinct = pieces.dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


class Decoder:
    """Decodes token ids to bytes by tree reduction: chunks of ids are concatenated pairwise."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(map(tokens.get, range(self._unknown + 1)), pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if any id is null or out of vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        nodes = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        nodes, counts = _concatenate_level(nodes, counts, _LEAF_TOKENS)
        while len(nodes) > len(id_lists):
            nodes, counts = _concatenate_level(nodes, counts, 2)
        return nodes


def _concatenate_level(
    nodes: pa.Array, counts: np.ndarray, width: int
) -> tuple[pa.Array, np.ndarray]:
    """Concatenate each text's `counts` nodes in groups of `width`, into at least one parent node."""
    parents = np.maximum(-(-counts // width), 1)
    pos = expand_ranges(np.zeros_like(parents), parents)
    offsets = np.append(
        np.repeat(sizes_to_offsets(counts)[:-1], parents) + pos * width, len(nodes)
    )
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, nodes), b""), parents


@lru_cache(maxsize=2)
def _get_cached_codec[Codec](kind: type[Codec], ranks: Broadcast) -> Codec:
    """Return an encoder or decoder, cached per worker for reuse across batches."""
    return kind(ranks.value)


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize `text` with the tiktoken file at `vocabulary`, adding `token_ids` and `n_tokens`.

    There are no special tokens. Null or empty text yields no ids, and text is never truncated.
    Merges of equal rank are applied leftmost first. All rows are preserved, including duplicates,
    and existing output columns are overwritten. No shuffle is required.
    """
    ranks = broadcast_ranks(docs.sparkSession, vocabulary)
    encode_udf = tasks.make_arrow_udf(
        docs.sparkSession,
        lambda texts: _get_cached_codec(Encoder, ranks).encode(texts),
        pa.list_(pa.int32()),
    )
    encoded_df = tasks.with_struct_fields(
        docs, F.struct(encode_udf("text").alias("token_ids"))
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode `token_ids` to bytes, adding or overwriting the `decoded` column.

    A null or empty list yields empty bytes. A list with a null or unknown id yields null. The
    result is binary because a slice of an encoding may end inside a multi-byte character.
    """
    ranks = broadcast_ranks(rows.sparkSession, vocabulary)
    decode_udf = tasks.make_arrow_udf(
        rows.sparkSession,
        lambda id_lists: _get_cached_codec(Decoder, ranks).decode(id_lists),
        pa.binary(),
    )
    return rows.withColumn("decoded", decode_udf("token_ids"))
