"""Test helpers for building staging rows and source directories. All names and addresses are synthetic."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.campaign.feeds import CONTACTS
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources.feeds import Feed

FEEDS = (ORDERS, ORDER_ITEMS, CONTACTS)

_LINES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "received_at": pa.timestamp("us"),
        "line_text": pa.string(),
    }
)


def nightly_load_time(day_offset: int) -> datetime:
    """Return a nightly load timestamp; offset 0 falls in a daylight saving time gap."""
    return datetime(2024, 3, 10, 2, 30) + timedelta(days=day_offset)


def _make_row(feed: Feed, defaults: str, loaded: int, changes: Mapping) -> dict:
    assert set(changes) <= set(feed.columns)
    values = dict(zip(feed.columns, defaults.split(), strict=True))
    return {**values, **changes, "loaded_at": nightly_load_time(loaded)}


def order(order_id="1", loaded=0, **changes) -> dict:
    defaults = "1 7 Ana Lune ana@shop.example Orvel Velmora 2023-01-05 Gold 2024-01-15 completed 0"
    return _make_row(ORDERS, defaults, loaded, {"order_id": order_id, **changes})


def item(order_item_id="1", order_id="1", loaded=0, **changes) -> dict:
    ids = {"order_item_id": order_item_id, "order_id": order_id}
    return _make_row(
        ORDER_ITEMS, "1 1 3 Kettle Kitchen 1 10.00", loaded, {**ids, **changes}
    )


def call(loaded=0, **changes) -> dict:
    defaults = """40 clerk married bachelor no yes no mobile may mon 120 1 999 0 nonexistent
        1.1 100.500 -30.5 2.500 6300.0 no"""
    return _make_row(CONTACTS, defaults, loaded, changes)


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_staging_df(
    spark: SparkSession, feed: Feed, rows: Iterable[dict]
) -> DataFrame:
    return table(spark, feed.schema, [list(row.values()) for row in rows])


def to_delimited_line(feed: Feed, row: Mapping) -> str:
    """Serialize a row in the feed's delimited format, quoting fields only when required."""

    def format_field(text: str | None) -> str:
        if text is None:
            return r"\N"
        needs_quotes = (
            feed.delimiter in text or text.startswith('"') or text.endswith("\r")
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return feed.delimiter.join(format_field(row[name]) for name in feed.columns)


def _write_part_file(directory: str, arrow_table: pa.Table) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(arrow_table, Path(directory, f".{filename}"))
    Path(directory, f".{filename}").rename(Path(directory, filename))


def append_staging_rows(source: str, feed: Feed, rows: Sequence[dict]) -> None:
    """Append rows to the feed's staging table as a new Parquet file."""
    _write_part_file(
        feed.staged_path(source),
        pa.Table.from_pylist(rows, to_arrow_schema(feed.schema)),
    )


def append_archived_lines(
    source: str, feed: Feed, lines: Iterable[tuple[int, int, datetime, str]]
) -> None:
    """Append raw lines to the feed's archive as a new Parquet file."""
    records = [dict(zip(_LINES_SCHEMA.names, line)) for line in lines]
    _write_part_file(
        feed.lines_path(source), pa.Table.from_pylist(records, _LINES_SCHEMA)
    )


def append_received_file(
    source: str, feed: Feed, rows: Sequence[dict], file_id: int = 1
) -> None:
    """Archive rows as a file with a header, using each row's `loaded_at` as its `received_at`."""
    header = (file_id, 1, nightly_load_time(0), feed.delimiter.join(feed.columns))
    lines = [
        (file_id, n, row["loaded_at"], to_delimited_line(feed, row))
        for n, row in enumerate(rows, 2)
    ]
    append_archived_lines(source, feed, [header, *lines])
