"""Byte-level BPE vocabularies in the tiktoken format: a base64 token and its rank on each line."""

import base64
import os
import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starwright.llm.words import as_bytes, sizes_to_offsets, slice_bytes
from starwright.runtime import files

# Pre-tokenization pattern: splits a text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_FILE_BYTES = 64 << 20

# Components of `SPLIT_PATTERN`: the character classes that form runs, and the contractions.
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def broadcast_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load the token-to-rank mapping from `path` and broadcast it to the executors.

    Defaults to the multilingual vocabulary in the local directory given by TOKENIZER_DIR.
    """
    path = path or "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCAB_FILE)
    )
    if files.size(spark, path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    lines = filter(None, map(bytes.split, files.read_bytes(spark, path).splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it can't encode every text"
        )
    return spark.sparkContext.broadcast(ranks)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using tiktoken so the Unicode versions match."""
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        table[_to_code_points(bytes(encoding.encode_ordinary(all_chars)).decode())] = (
            char_class
        )
    return table


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return the class of the character each byte belongs to. Invalid UTF-8 bytes are `_OTHER`."""
    classes = np.frombuffer(
        data.translate(_build_char_class_table()[:256].tobytes()), np.uint8
    ).copy()
    non_ascii_indices = np.flatnonzero(np.frombuffer(data, np.uint8) >= 0x80)
    code_points = _to_code_points(
        data.translate(None, bytes(range(0x80))).decode(errors="surrogateescape")
    )
    byte_lengths = np.where(
        code_points >> 8 == 0xDC,
        1,
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    classes[non_ascii_indices] = np.repeat(
        _build_char_class_table()[code_points], byte_lengths
    )
    return classes


def pretokenize(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split a batch of texts by `SPLIT_PATTERN`, returning the pieces and per-text offsets into them.

    The pattern is equivalent to splitting into runs of one character class, except that the last
    whitespace character before a non-whitespace character is split off and, if it is a space,
    attached to the next piece. A contraction at the start of a piece becomes its own piece.
    """
    text_bytes = as_bytes(texts)
    offsets = sizes_to_offsets(np.array([len(text) for text in text_bytes], np.int64))
    joined = b"".join(text_bytes)
    data = np.frombuffer(joined, np.uint8)
    classes = _classify_bytes(joined)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = False
    last_whitespace = np.flatnonzero(is_boundary[1:] & (classes == _BLANK))
    is_boundary[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_boundary[last_whitespace] = is_boundary[offsets] = True
    for text, offset in zip(text_bytes, offsets.tolist(), strict=False):
        for match in _CONTRACTION.finditer(text):
            if is_boundary[offset + match.start()]:
                (
                    is_boundary[offset + match.start() + 1],
                    is_boundary[offset + match.end()],
                ) = (False, True)
    boundaries = np.flatnonzero(is_boundary)
    return slice_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
