"""Tests that streaming matches batch output regardless of batching, row order or restarts."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwright.campaign.feeds import CONTACTS
from starwright.plans.sales_build import clean_orders
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.streaming.campaign import stream_campaign_conversion
from starwright.streaming.runner import TriggerConfig, StreamingJob, read_staging_stream
from starwright.streaming.sales import stream_clean_orders, stream_monthly_revenue
from starwright.streaming.staging import stream_load_monitor, stream_stage_files
from tests.rows import FEEDS, append_staging_rows, item, order

INPUT_TABLES = {
    stream_clean_orders: [ORDERS.staging_table],
    stream_load_monitor: [ORDERS.staging_table],
    stream_monthly_revenue: [ORDERS.staging_table, ORDER_ITEMS.staging_table],
    stream_campaign_conversion: [CONTACTS.staging_table],
    stream_stage_files: [feed.lines_table for feed in FEEDS],
}
NUM_CHUNKS = 3


def write_source_chunk(
    full_source: str, source: str, tables: list[str], chunk_index: int
) -> None:
    """Append a random third of each table to `source`, giving later chunks older mtimes."""
    for table in tables:
        rows = pq.read_table(Path(full_source, f"{table}.parquet"))
        shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
        file = Path(source, f"{table}.parquet", f"{chunk_index}.parquet")
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows.take(shuffled_indices[chunk_index::NUM_CHUNKS]), file)
        os.utime(file, (0, 1.7e9 - chunk_index * 1e7))


def test_uncommitted_batch_is_replayed_on_restart(spark, source, target, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped before the commit")

    append_staging_rows(
        source, ORDERS, [order("1"), order("2", loaded=2, order_date="spoilt")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr("starwright.runtime.files.create_text", fail_commit)
        stream_clean_orders(spark, source, target)
    append_staging_rows(source, ORDERS, [order("2", loaded=1)])
    assert [
        row.order_id for row in stream_clean_orders(spark, source, target).collect()
    ] == ["1"]


def test_running_stream_processes_new_files(spark, source, target):
    trigger = TriggerConfig(every="200 milliseconds")
    warehouse = Sales.open_warehouse(spark, target)
    append_staging_rows(source, ORDERS, [order("1")])
    orders_df = read_staging_stream(spark, source, ORDERS, trigger)
    job = StreamingJob(
        warehouse, "seen", orders_df, lambda txn, df: txn.append("seen", df)
    )
    query = job.start(trigger)
    try:
        query.processAllAvailable()
        append_staging_rows(source, ORDERS, [order("2")])
        deadline = time.monotonic() + 120
        while job.result().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.order_id for row in job.result().collect()) == ["1", "2"]


def test_raw_files_are_staged_when_other_feeds_are_empty(spark, source, target):
    for feed in FEEDS:
        Path(feed.files_path(source)).mkdir(parents=True)
    # The last line is intentionally malformed.
    file = Path(ORDERS.files_path(source), "monday.csv")
    file.write_text('header\n1,7,,,,,,,,2024-1-5\n2,"open\n')
    log_df = stream_stage_files(spark, source, target).select(
        "feed", "rejected_lines", "staged_rows"
    )
    assert log_df.collect() == [("orders", 1, 1)]
    assert Sales(spark, target).stg_orders.first()[-4:-1] == ("2024-1-5", None, None)
    assert clean_orders(spark, target, target).first()[:2] == ("1", "7")
