"""Full builds of the sales warehouse: staging, clean tables, star schema and marts.

Each job overwrites its tables in `target`; without a target it does a dry run in a scratch folder.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.frames import row_counts
from starwright.plans import publishing, staging
from starwright.plans.layers import Layer, Report, check_tables, run_layers
from starwright.runtime.parallel import parallel_map, run_in_parallel
from starwright.sales import cleaning, history, star
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sales.queries import KPIS
from starwright.settings import Settings
from starwright.sources.feeds import Feed
from starwright.sources.warehouse import TableLayout, Transaction, Warehouse

FEEDS = (ORDERS, ORDER_ITEMS)
CLEAN_TABLES = {ORDERS: "clean_orders", ORDER_ITEMS: "clean_order_items"}
STAR_TABLES = ("dim_customers", "dim_products", "dim_date", "fact_sales")

# The column summed as a control total to verify that each view was exported completely.
CONTROL_AMOUNTS = {
    "vw_sales_analysis": "net_revenue",
    "vw_customer_kpis": "lifetime_value",
}


def latest_raw_table(feed: Feed) -> str:
    """Return the table name for the latest raw record per key, which merges compare against."""
    return f"latest_{feed.name}"


def store_latest_raw(txn: Transaction, feed: Feed, staged: DataFrame) -> DataFrame:
    """Overwrite the feed's `latest_raw_table`, which is kept until its clean table is rebuilt."""
    latest_df = cleaning.get_latest_records(staged, feed, txn.settings.collated)
    return txn.replace(
        latest_raw_table(feed),
        latest_df,
        [CLEAN_TABLES[feed]],
        TableLayout(sort_by=feed.key),
    )


def _store_clean_and_latest_raw(txn: Transaction, feed: Feed) -> None:
    """Write a clean table and its `latest_raw_table` with a single shuffle of the staged rows."""
    staged_df = txn.read(feed.staging_table)
    layout = TableLayout(sort_by=feed.key)
    latest_df = cleaning.get_latest_records(staged_df, feed, txn.settings.collated)
    clean_df = cleaning.VALID_ROW_FILTERS[feed](
        txn.replace(latest_raw_table(feed), latest_df, layout=layout)
    )
    txn.settle(feed.staging_table)
    txn.replace(CLEAN_TABLES[feed], clean_df, [feed.staging_table], layout)
    txn.retire_with(latest_raw_table(feed), CLEAN_TABLES[feed])


def _store_table(txn: Transaction, name: str) -> None:
    """Build and write a table, sorted by primary key so merges can skip unaffected key ranges."""
    settings = txn.settings
    layout = TableLayout(sort_by=star.TABLE_KEYS[name].primary)
    if name == "fact_sales":
        inputs = ["clean_order_items", "clean_orders"]
        df = star.build_stored_fact(*map(txn.read, inputs), settings.fact_period)
        hidden_columns = ("product_name", "category", star.PERIOD_COLUMN)
        layout = replace(layout, partition_by=star.PERIOD_COLUMN, hidden=hidden_columns)
    elif name == "dim_date":
        inputs = ["clean_orders"]
        df = star.dim_date(txn.read("clean_orders"))
    elif dimension := star.STORED_DIMENSIONS.get(name):
        inputs = [dimension.source]
        df = dimension.winners(txn.read(dimension.source, hidden=True))
        layout = replace(layout, hidden=dimension.recency)
    else:
        (feed,) = (feed for feed, table in CLEAN_TABLES.items() if table == name)
        inputs = [feed.staging_table]
        staged_df = txn.read(feed.staging_table)
        df = cleaning.clean_stored_staging(
            staged_df, feed, settings.collated, txn.scratch_folder
        )
        txn.settle(feed.staging_table)
    derived = star.derived_columns() if name == "fact_sales" else None
    txn.replace(name, df, inputs, layout, derived=derived)


def store_tables(txn: Transaction, tables: Sequence[str]) -> None:
    """Overwrite a layer's tables in parallel. `dim_products` runs last to reuse the fact's join."""
    parallel_map(
        txn.spark, set(tables) - {"dim_products"}, lambda name: _store_table(txn, name)
    )
    if "dim_products" in tables:
        _store_table(txn, "dim_products")


def clean_layer(feeds: Sequence[Feed] = FEEDS, for_merges: bool = False) -> Layer:
    """Return a layer that cleans staged rows, validates keys, and counts rows and imputed emails.

    `for_merges` also persists the latest raw records, so the first merge need not recompute them.
    """
    tables = [CLEAN_TABLES[feed] for feed in feeds]

    def build(txn: Transaction) -> Report:
        if for_merges:
            parallel_map(
                txn.spark, feeds, lambda feed: _store_clean_and_latest_raw(txn, feed)
            )
        else:
            store_tables(txn, tables)
        dfs_to_count = {
            feed.staging_table: txn.read(feed.staging_table) for feed in feeds
        }
        if ORDERS in feeds:
            orders_df = txn.read("clean_orders")
            dfs_to_count["imputed_emails"] = orders_df.filter(
                cleaning.has_imputed_email()
            )
        counts, table_sizes = run_in_parallel(
            txn.spark,
            lambda: row_counts(dfs_to_count).first().asDict(),
            lambda: check_tables(txn, star.TABLE_KEYS, tables),
        )
        return counts | table_sizes

    return Layer("clean", build, ", ".join(tables))


def star_layer(tables: Sequence[str] = STAR_TABLES) -> Layer:
    """Return a layer that builds the star schema, failing on primary or foreign key violations."""

    def build(txn: Transaction) -> Report:
        store_tables(txn, tables)
        return check_tables(txn, star.TABLE_KEYS, tables)

    return Layer("star", build, ", ".join(tables))


MART_LAYER = publishing.mart_layer(Sales, KPIS)


def layers(
    source: str, already_staged: bool = False, settings: Settings | None = None
) -> list[Layer]:
    """Return the four layers of a full build from the raw files or staging tables in `source`."""
    staging_layer = staging.staging_layer(source, FEEDS, already_staged, settings)
    return [staging_layer, clean_layer(), star_layer(), MART_LAYER]


def build_from_staged(
    spark: SparkSession,
    source: str,
    target: str | None,
    feeds: Sequence[Feed] = FEEDS,
    star_tables: Sequence[str] = STAR_TABLES,
) -> Warehouse:
    """Build the clean tables for `feeds`, then `star_tables`, from the rows staged in `source`."""
    warehouse = Sales.open_warehouse(spark, target)
    star_layers = [star_layer(star_tables)] if star_tables else []
    run_layers(
        warehouse,
        [staging.from_tables(source, feeds), clean_layer(feeds), *star_layers],
    )
    return warehouse


def build_missing(
    warehouse: Warehouse,
    source: str,
    feeds: Sequence[Feed],
    star_tables: Sequence[str],
    for_merges: bool = False,
) -> None:
    """Build tables as `build_from_staged` does, skipping those that already exist."""
    layers_to_run = []
    if feeds_to_stage := [
        feed for feed in feeds if feed.staging_table not in warehouse
    ]:
        layers_to_run.append(staging.from_tables(source, feeds_to_stage))
    if feeds_to_clean := [
        feed for feed in feeds if CLEAN_TABLES[feed] not in warehouse
    ]:
        layers_to_run.append(clean_layer(feeds_to_clean, for_merges))
    if missing_star_tables := [
        table for table in star_tables if table not in warehouse
    ]:
        layers_to_run.append(star_layer(missing_star_tables))
    if layers_to_run:
        run_layers(warehouse, layers_to_run)


def clean_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return one typed, standardised row per staged order."""
    return build_from_staged(spark, source, target, [ORDERS], ()).read("clean_orders")


def clean_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return one typed row per staged order item that has an order id and a quantity."""
    return build_from_staged(spark, source, target, [ORDER_ITEMS], ()).read(
        "clean_order_items"
    )


def sales_star_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the clean and star tables from staged rows, and return the star tables' row counts."""
    return Sales.stored_in(build_from_staged(spark, source, target)).star_sizes()


def customer_history_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return customer segment and address history (SCD Type 2) with sales per version."""
    sales = Sales(spark, source)
    void_statuses = sales.settings.void_statuses
    history_df = history.customer_history(
        sales.clean_orders, sales.fact_sales, void_statuses
    )
    with Sales.open_warehouse(spark, target).transaction("history") as txn:
        stored_df = txn.replace(
            "customer_history", history_df, Sales.lineage, is_copy=True
        )
        history.enforce_contiguous_history(stored_df)
    return stored_df


def sales_marts_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the stored star schema's views and KPIs, and return the exports' control totals.

    Existing tables are not modified. Any missing from `target` are first built from the rows staged
    in `source`.
    """
    warehouse = Sales.open_warehouse(spark, target)
    build_missing(warehouse, source, FEEDS, STAR_TABLES)
    publishing.export(warehouse, MART_LAYER)
    return publishing.export_totals(Sales.stored_in(warehouse), CONTROL_AMOUNTS)


def sales_warehouse_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    resume: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the warehouse from raw files, and return the exported customer mart.

    With `resume`, an interrupted build restarts from the layer where it stopped.
    """
    warehouse = Sales.open_warehouse(spark, target)
    run_layers(warehouse, layers(source, settings=settings), resume)
    return publishing.exported_views(Sales.stored_in(warehouse))["vw_customer_kpis"]
