"""Streaming ingestion of source files into staging tables, and data quality monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.campaign.catalog import Campaign
from starwright.campaign.feeds import CONTACTS
from starwright.functions.text import is_blank
from starwright.operators.changes import as_upserts
from starwright.operators.dedup import LOADED_AT
from starwright.operators.frames import union_by_name, union_with_source
from starwright.operators.key_sets import KeySet
from starwright.plans.staging import append_streamed
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources import delimited
from starwright.sources.feeds import Feed
from starwright.sources.warehouse import Transaction
from starwright.streaming.runner import (
    TriggerConfig,
    StreamingJob,
    read_lines_stream,
    run_streams,
    read_staging_stream,
)

LOAD_MONITOR_TABLE = "load_monitor"


def load_log_table(feed: Feed) -> str:
    """Return the name of the feed's load log table, which has one row per received file."""
    return f"load_log_{feed.name}"


def _stage_batch(source: str, feed: Feed, work: Transaction, lines: DataFrame) -> None:
    """Stage a batch's rows and update the load log, summing counts for files that span batches."""
    classified_df = delimited.classify_lines(delimited.add_line_numbers(lines), feed)
    append_streamed(work, feed, delimited.staged_rows(classified_df, feed), source)
    batch_stats_df = classified_df.groupBy("file_id").agg(
        F.max("received_at").alias(LOADED_AT), *delimited.line_counts()
    )
    log_table = load_log_table(feed)
    if log_table not in work:
        work.replace(log_table, batch_stats_df, built_from=[feed.staging_table])
        return
    count_aggs = [
        F.sum(name).alias(name)
        for name in batch_stats_df.drop("file_id", LOADED_AT).columns
    ]
    batch_stats_df = work.hold(batch_stats_df)
    existing_stats_df = KeySet(batch_stats_df.select("file_id")).matching(
        work.read(log_table)
    )
    by_file = union_by_name([existing_stats_df, batch_stats_df]).groupBy("file_id")
    work.merge(
        log_table,
        as_upserts(by_file.agg(F.max(LOADED_AT).alias(LOADED_AT), *count_aggs)),
        "file_id",
    )


def stream_stage_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stage incoming order, order item and call files, each line exactly once; return the load log.

    Rows are appended to the staging tables in `target` and cleaned by the next build, merge or
    append. The stream fails if a batch job has already staged files from the same `source` there.
    """
    sales = Sales.open_warehouse(spark, target)
    campaign = Campaign.open_warehouse(spark, target)
    jobs = {
        feed.name: StreamingJob(
            warehouse,
            load_log_table(feed),
            read_lines_stream(spark, source, feed, pace),
            partial(_stage_batch, source, feed),
        )
        for feed, warehouse in {
            ORDERS: sales,
            ORDER_ITEMS: sales,
            CONTACTS: campaign,
        }.items()
    }
    run_streams(jobs.values(), pace)
    return union_with_source("feed", {name: job.result() for name, job in jobs.items()})


def daily_load_quality(staged_orders_df: DataFrame) -> DataFrame:
    """Return row, blank key, blank email and invalid date counts and max delay per load date."""
    load_date = F.col(LOADED_AT).cast("date")
    order_date = ORDERS.parse("order_date")
    return staged_orders_df.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(is_blank("order_id")).alias("blank_key_rows"),
        F.count_if(is_blank("email")).alias("blank_email_rows"),
        F.count_if(order_date.isNull()).alias("bad_date_rows"),
        F.max(F.datediff(load_date, order_date)).alias("max_delay_days"),
    )


def stream_load_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily volume and data quality metrics for staged orders to detect a broken feed."""
    return StreamingJob(
        Sales.open_warehouse(spark, target),
        LOAD_MONITOR_TABLE,
        daily_load_quality(read_staging_stream(spark, source, ORDERS, pace)),
        lambda work, metrics_df: work.replace(LOAD_MONITOR_TABLE, metrics_df),
        output_mode="complete",
    ).run(pace)
