"""The staging layer: loads raw files into string-typed tables with a load timestamp."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright.campaign.catalog import Campaign
from starwright.campaign.feeds import CONTACTS
from starwright.operators.dedup import LOADED_AT
from starwright.operators.frames import union_with_source
from starwright.plans.layers import Layer, Report, run_layers
from starwright.runtime import files
from starwright.runtime.parallel import parallel_map
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.settings import Settings
from starwright.sources import delimited
from starwright.sources.feeds import Feed
from starwright.sources.warehouse import Transaction, Warehouse


class StagingConflict(RuntimeError):
    """Raised when two jobs would load the same files into one staging table."""


def _batch_sources_note(feed: Feed) -> str:
    """Return the metadata key for the source paths that batch jobs have staged for the feed."""
    return f"files loaded into {feed.staging_table}"


def append_received(
    txn: Transaction, feed: Feed, rows: DataFrame, source: str | None
) -> None:
    """Stage rows that are cleaned in the same step, and record `source` as batch-loaded."""
    staged_df = txn.append(feed.staging_table, rows)
    if source and not staged_df.isEmpty():
        sources = {
            *txn.notes.get(_batch_sources_note(feed), []),
            files.qualify_path(txn.spark, source),
        }
        txn.notes[_batch_sources_note(feed)] = sorted(sources)


def append_streamed(txn: Transaction, feed: Feed, rows: DataFrame, source: str) -> None:
    """Stage rows for the next build, merge or append to clean.

    Raises `StagingConflict` if a batch job has already loaded `source`, to prevent duplicates.
    """
    if files.qualify_path(txn.spark, source) in txn.notes.get(
        _batch_sources_note(feed), []
    ):
        raise StagingConflict(
            f"a batch job has already staged files of {source} in {feed.staging_table} of "
            f"{txn.root}; give the stream a folder or a target of its own"
        )
    txn.append(feed.staging_table, rows, pending=True)


def staging_layer(
    source: str, feeds: Sequence[Feed], already_staged: bool, settings: Settings | None
) -> Layer:
    """Return a full build's staging layer, which saves `settings`; None keeps the previous ones."""
    layer = (from_tables if already_staged else from_files)(source, feeds)
    if settings is None:
        return layer

    def build(txn: Transaction) -> Report:
        txn.notes["settings"] = asdict(settings)
        return layer.build(txn)

    settings_suffix = (
        "" if settings == Settings() else f" with {json.dumps(asdict(settings))}"
    )
    return Layer(layer.name, build, layer.scope + settings_suffix)


def from_files(
    source: str, feeds: Sequence[Feed], loaded_at: datetime | None = None
) -> Layer:
    """Return a layer that overwrites each feed's staging table from the raw files in `source`.

    The load timestamp is `loaded_at` if given, otherwise each file's arrival time. Lines are
    counted by outcome during the write, and skipped hidden files are reported.
    """

    def stage_feed(txn: Transaction, feed: Feed) -> Report:
        observation = Observation()
        lines_df = delimited.classify_lines(
            delimited.read_received_lines(txn.spark, source, feed), feed
        )
        lines_df = lines_df.observe(observation, *delimited.line_counts())
        txn.replace(
            feed.staging_table, delimited.staged_rows(lines_df, feed, loaded_at)
        )
        txn.notes[_batch_sources_note(feed)] = [files.qualify_path(txn.spark, source)]
        report = {
            name: observation.get[name] for name in ("staged_rows", "rejected_lines")
        }
        hidden_files = delimited.unread_files(txn.spark, source, feed)
        return report | {"unread_files": hidden_files} if hidden_files else report

    def build(txn: Transaction) -> Report:
        reports = parallel_map(txn.spark, feeds, lambda feed: stage_feed(txn, feed))
        return {feed.staging_table: report for feed, report in reports.items()}

    return Layer(
        "staging", build, f"{_format_table_names(feeds)} from the files in {source}"
    )


def from_tables(source: str, feeds: Sequence[Feed]) -> Layer:
    """Return a layer that registers the staging tables in `source` in place, without copying.

    If `source` is also the build's target, previously staged rows are preserved.
    """

    def build(txn: Transaction) -> Report:
        if files.qualify_path(txn.spark, source) == files.parent(txn.spark, txn.root):
            feeds_to_link = [feed for feed in feeds if feed.staging_table not in txn]
        else:
            feeds_to_link = feeds
        for feed in feeds_to_link:
            txn.link(feed.staging_table, feed.staged_path(source), feed.schema)
            txn.notes.pop(_batch_sources_note(feed), None)
        return {
            feed.staging_table: {"linked": feed.staged_path(source)}
            for feed in feeds_to_link
        }

    return Layer(
        "staging", build, f"{_format_table_names(feeds)} from the tables in {source}"
    )


def _format_table_names(feeds: Sequence[Feed]) -> str:
    return ", ".join(feed.staging_table for feed in feeds)


def _load_feed(
    warehouse: Warehouse, source: str, feed: Feed, loaded_at: datetime | None
) -> DataFrame:
    run_layers(warehouse, [from_files(source, [feed], loaded_at)])
    return warehouse.read(feed.staging_table)


def load_orders_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the orders staging table from the comma-separated files in `source`."""
    return _load_feed(Sales.open_warehouse(spark, target), source, ORDERS, loaded_at)


def load_order_items_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the order items staging table from the comma-separated files in `source`."""
    return _load_feed(
        Sales.open_warehouse(spark, target), source, ORDER_ITEMS, loaded_at
    )


def load_contacts_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the contacts staging table from the semicolon-separated files in `source`."""
    return _load_feed(
        Campaign.open_warehouse(spark, target), source, CONTACTS, loaded_at
    )


def load_stamp(spark: SparkSession, source: str) -> DataFrame:
    """Count raw rows by feed and the load timestamp they would get, used to rank duplicates."""
    timestamps_by_feed = {
        feed.name: delimited.read_received_rows(spark, source, feed).select(LOADED_AT)
        for feed in (ORDERS, ORDER_ITEMS, CONTACTS)
    }
    timestamps_df = union_with_source("feed", timestamps_by_feed)
    return timestamps_df.groupBy("feed", LOADED_AT).agg(
        F.count("*").alias("staged_rows")
    )
