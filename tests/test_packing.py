"""Tests for packing and unpacking string columns. The malformed strings are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from starwright.operators.packing import PACKED_COL, pack, unpack
from tests.rows import table

TEXTS = [
    None,
    b"",
    b"\0",
    b"\1",
    b"\2",
    b"\x020",
    b"a",
    b"a\0",
    b"a\1b",
    b"a ",
    b"\xc3",
    b"\xa9",
]


def test_packing_preserves_sort_order_and_round_trips(spark):
    pairs = list(product([*TEXTS, "é😀".encode()], repeat=2))
    columns = ["one", "the other"]
    df = table(spark, "one binary, `the other` binary", pairs)
    packed_df = pack(df.select(*(F.col(c).cast("string") for c in columns)), columns)
    assert packed_df.select(PACKED_COL).distinct().count() == len(pairs)
    unpacked_df = unpack(packed_df.orderBy(PACKED_COL), columns)
    actual = unpacked_df.select(
        *(F.col(c).cast("binary") for c in unpacked_df.columns)
    ).collect()
    expected = sorted(
        pairs, key=lambda pair: [(value is not None, value) for value in pair]
    )
    assert list(map(tuple, actual)) == expected


def test_round_trip_with_no_packed_columns_leaves_rows_unchanged(spark):
    assert unpack(pack(spark.range(3), []), []).collect() == spark.range(3).collect()
