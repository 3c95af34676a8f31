"""Sales tables, updated incrementally from streams of staged rows.

The latest record is determined by load time, never by arrival order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.changes import (
    CHANGE_TYPE_COL,
    DELETE,
    UPDATE,
    get_preimages,
    get_postimages,
    get_affected_values,
)
from starwright.operators.dedup import drop_blank_keys, latest_record_agg
from starwright.operators.frames import union_by_name, union_with_source
from starwright.operators.key_sets import KeySet
from starwright.plans.sales_build import CLEAN_TABLES, FEEDS, store_tables
from starwright.plans.sales_merge import fact_around, merge_rows
from starwright.runtime.parallel import parallel_map
from starwright.sales import cleaning, kpis
from starwright.sales.catalog import CURRENT_ORDERS, Sales
from starwright.sales.feeds import ORDERS
from starwright.sources.feeds import Feed
from starwright.sources.warehouse import Transaction
from starwright.streaming.runner import TriggerConfig, StreamingJob, read_staging_stream

MONTHLY_REVENUE_TABLE = "monthly_revenue"

_FACT_VERSION_KEY = "fact behind monthly_revenue"


def _merge_orders(work: Transaction, winners: DataFrame) -> None:
    """Upsert each order's latest record, or delete the order if that record has no valid date."""
    rules = cleaning.order_rules()
    change_type = F.when(rules["order_date"].isNull(), DELETE).otherwise(UPDATE)
    changes_df = winners.select(
        change_type.alias(CHANGE_TYPE_COL),
        "order_id",
        *(rule.alias(name) for name, rule in rules.items())
    )
    if CURRENT_ORDERS in work:
        work.merge(CURRENT_ORDERS, changes_df, "order_id")
    else:
        work.replace(CURRENT_ORDERS, get_postimages(changes_df))


def stream_clean_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return a table of clean orders from a stream of staged orders.

    The state store holds each order's latest raw record, valid or not, so the cost of a batch
    scales with its own size and the target table is written without being read. If `target` has no
    staged orders, queries use this table as the clean orders.
    """
    warehouse = Sales.open_warehouse(spark, target)
    latest_orders_df = (
        drop_blank_keys(read_staging_stream(spark, source, ORDERS, pace), "order_id")
        .groupBy("order_id")
        .agg(latest_record_agg(ORDERS.columns[1:]).alias("winner"))
        .select("order_id", "winner.*")
    )
    return StreamingJob(
        warehouse,
        CURRENT_ORDERS,
        latest_orders_df,
        _merge_orders,
        "update",
        state_per_record=True,
    ).run(pace)


def _run_initial_load(work: Transaction, received: Mapping[Feed, DataFrame]) -> None:
    """Create the tables that later batches are merged into."""

    def load_feed(feed: Feed) -> None:
        work.append(feed.staging_table, received[feed])
        store_tables(work, [CLEAN_TABLES[feed]])

    parallel_map(work.spark, received, load_feed)
    store_tables(work, ["fact_sales"])


def _apply_monthly_deltas(work: Transaction, fact_changes_df: DataFrame) -> DataFrame:
    """Return monthly totals with the affected orders' old values retracted and new values added.

    Each order belongs to a single month, so order counts are additive, like the amounts.
    """
    affected_orders = KeySet(get_affected_values(fact_changes_df, "order_id"))
    fact_df = fact_around(work, get_affected_values(fact_changes_df, "order_date"))
    after_df = work.hold(affected_orders.matching(fact_df))
    unchanged_df = after_df.join(fact_changes_df, "order_item_id", "left_anti")
    before_df = union_by_name([unchanged_df, get_preimages(fact_changes_df)])
    monthly_df = work.read(MONTHLY_REVENUE_TABLE)
    measure_cols = monthly_df.drop("sales_month").columns
    retractions_df = kpis.monthly_totals(before_df).withColumns(
        {name: -F.col(name) for name in measure_cols}
    )
    return (
        union_by_name([monthly_df, retractions_df, kpis.monthly_totals(after_df)])
        .groupBy("sales_month")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .filter("valid_orders > 0")
    )


def _update_revenue(work: Transaction, batch: DataFrame) -> None:
    feed_dfs = {
        feed: batch.filter(F.col("feed") == feed.name).select(*feed.schema.names)
        for feed in FEEDS
    }
    # A rebuild or batch merge since the last micro-batch leaves the monthly totals stale.
    is_in_sync = "fact_sales" in work and work.notes.get(
        _FACT_VERSION_KEY
    ) == work.version_of("fact_sales")
    if is_in_sync:
        monthly_df = _apply_monthly_deltas(
            work, merge_rows(work, feed_dfs)["fact_sales"]
        )
    else:
        load = merge_rows if "fact_sales" in work else _run_initial_load
        load(work, feed_dfs)
        monthly_df = kpis.monthly_totals(work.read("fact_sales"))
    work.replace(MONTHLY_REVENUE_TABLE, monthly_df)
    work.notes[_FACT_VERSION_KEY] = work.version_of("fact_sales")


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain monthly valid orders, units and revenue from staged orders and order items.

    A stream-stream join cannot retract emitted rows, which corrected or cancelled orders require.
    Instead, each batch is merged into the stored sales tables, and the monthly totals are adjusted
    by the deltas of the affected orders.
    """
    warehouse = Sales.open_warehouse(spark, target)
    feed_streams = {
        feed.name: read_staging_stream(spark, source, feed, pace) for feed in FEEDS
    }
    return StreamingJob(
        warehouse,
        MONTHLY_REVENUE_TABLE,
        union_with_source("feed", feed_streams),
        _update_revenue,
    ).run(pace)
