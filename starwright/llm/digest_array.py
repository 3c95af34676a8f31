"""A string set indexed by sorted 64-bit digests, stored in files that workers memory-map and search.

Each file holds the entries for one digest range, as little-endian arrays:

    count | digests, ascending | count + 1 offsets | one value byte per entry | string data

Workers on the same machine share one copy in the page cache, and a lookup touches only a few pages.
Digests only locate candidates; matches are verified against the stored string.
"""

import mmap
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.words import sizes_to_offsets, slice_bytes
from starwright.runtime import files

NOT_FOUND = -1

_FILE_SCHEMA = pa.schema({"content": pa.binary()})


def digest(string: Column) -> Column:
    """Return the 64-bit xxHash used as a string's lookup key."""
    return F.xxhash64(string)


def serialize_entries(
    digests: np.ndarray, strings: list[bytes], values: np.ndarray
) -> bytes:
    """Serialize entries into the shard file format. They must already be sorted by digest."""
    offsets = sizes_to_offsets(np.array([len(string) for string in strings], np.int64))
    header = np.concatenate([[len(strings)], digests, offsets]).astype("<i8")
    return b"".join([header.tobytes(), values.astype(np.int8).tobytes(), *strings])


def write(entries: DataFrame, folder: str, entries_per_file: int = 250_000) -> None:
    """Write distinct entries (`string`, `value` in 0-127) to a new folder, one file per digest range."""
    prefix_bits = max((entries.count() - 1) // entries_per_file, 0).bit_length()
    entry = F.struct(digest(F.col("string")).alias("digest"), "string", "value")
    shard_key = (
        F.shiftright(entry["digest"], 64 - prefix_bits) if prefix_bits else F.lit("all")
    )
    shards_df = entries.groupBy(shard_key).agg(
        F.sort_array(F.collect_list(entry)).alias("sorted")
    )

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard_entries in batch["sorted"]:
                digests, strings, values = shard_entries.values.flatten()
                strings = strings.cast(pa.binary()).to_pylist()
                yield {
                    "content": [
                        serialize_entries(
                            digests.to_numpy(), strings, values.to_numpy()
                        )
                    ]
                }

    serialized_df = tasks.map_batches(
        shards_df.select("sorted"), serialize_shards, _FILE_SCHEMA
    )
    # The text writer passes bytes through unchanged, and the trailing newline is never read.
    serialized_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder)


def distribute_files(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Distribute the shard files to all current and future executors, and return their names."""
    names = tuple(
        name for name in files.list_folder(spark, folder) if name.startswith("part-")
    )
    for name in names:
        spark.sparkContext.addFile(files.qualify_path(spark, files.join(folder, name)))
    return names


class _DigestShard:
    """Zero-copy views of the arrays in one shard file."""

    def __init__(self, content: bytes | mmap.mmap):
        count = int.from_bytes(content[:8], "little")
        self.digests = np.frombuffer(content, "<i8", count, 8)
        offsets = np.frombuffer(content, "<i8", count + 1, 8 + 8 * count)
        self.values = np.frombuffer(content, np.int8, count, 16 + 16 * count)
        self.strings = slice_bytes(
            np.frombuffer(content, np.uint8, offset=16 + 17 * count), offsets
        )


class DigestArray:
    """A read-only lookup table backed by digest shards."""

    def __init__(self, buffers: Iterable[bytes | mmap.mmap]):
        self._ranges = [_DigestShard(content) for content in buffers]

    @classmethod
    def mapped(cls, names: Iterable[str]) -> "DigestArray":
        """Memory-map the files returned by `distribute_files`. Call this from within a task."""
        buffers = []
        for path in filter(os.path.getsize, map(SparkFiles.get, names)):
            with open(path, "rb") as file:
                buffers.append(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        return cls(buffers)

    def lookup(self, digests: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return each string's value, or `NOT_FOUND`. Collisions are resolved by comparing strings."""
        strings = strings.cast(pa.large_binary())
        results = np.full(len(digests), NOT_FOUND, np.int8)
        order = np.argsort(digests)
        sorted_digests = digests[order]
        for shard in self._ranges:
            low = np.searchsorted(sorted_digests, shard.digests[0], "left")
            probes = order[
                low : np.searchsorted(sorted_digests, shard.digests[-1], "right")
            ]
            cursors = np.searchsorted(shard.digests, digests[probes], "left")
            ends = np.searchsorted(shard.digests, digests[probes], "right")
            while (is_active := cursors < ends).any():
                probes = probes[is_active]
                cursors = cursors[is_active]
                ends = ends[is_active]
                is_match = pc.equal(shard.strings.take(cursors), strings.take(probes))
                is_match = is_match.to_numpy(zero_copy_only=False)
                results[probes[is_match]] = shard.values[cursors[is_match]]
                cursors = cursors + 1
        return results
