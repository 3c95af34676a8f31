"""Data-quality reports for a source folder containing staging tables or built warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.campaign import star as campaign_star
from starwright.campaign.catalog import Campaign
from starwright.campaign.feeds import CONTACTS
from starwright.campaign.measures import PREVIOUS_OUTCOME_COLUMN
from starwright.operators.constraints import foreign_key_report
from starwright.operators.dedup import deduplicate_collated
from starwright.operators.frames import union_by_name, union_with_source
from starwright.quality import marts, recodes, staging
from starwright.runtime import scratch
from starwright.sales import star as sales_star
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources import delimited
from starwright.sources.feeds import Feed


def _read_staging_tables(spark: SparkSession, source: str) -> dict[Feed, DataFrame]:
    sales = Sales(spark, source)
    return {
        ORDERS: sales.stg_orders,
        ORDER_ITEMS: sales.stg_order_items,
        CONTACTS: Campaign(spark, source).stg_contacts,
    }


def qa_load_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each staging table."""
    counts = {
        feed.staging_table: df.agg(F.count("*").alias("row_count"))
        for feed, df in _read_staging_tables(spark, source).items()
    }
    return union_with_source("table_name", counts)


def qa_rejected_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw lines rejected for malformed quoting, to report to the data provider.

    Archives identify files only by id, so archived lines have no `file_name`.
    """
    lines_by_feed = {
        feed.name: delimited.classify_lines(
            delimited.read_received_lines(spark, source, feed), feed
        )
        for feed in (ORDERS, ORDER_ITEMS, CONTACTS)
    }
    rejected_df = union_with_source("feed", lines_by_feed).filter(
        F.col("outcome") == delimited.REJECTED
    )
    return rejected_df.select(
        "feed", "file_id", "file_name", "line_no", "received_at", "line_text"
    )


def qa_preview(
    spark: SparkSession,
    source: str,
    rows: int = 10,
    table: str = CONTACTS.staging_table,
) -> DataFrame:
    """Return the first rows of a staging table in deterministic order, to spot-check a load."""
    catalog_by_feed = {ORDERS: Sales, ORDER_ITEMS: Sales, CONTACTS: Campaign}
    catalog_by_table = {
        feed.staging_table: catalog for feed, catalog in catalog_by_feed.items()
    }
    if table not in catalog_by_table:
        raise ValueError(
            f"no staging table is named {table}; choose from {[*catalog_by_table]}"
        )
    return staging.preview(getattr(catalog_by_table[table](spark, source), table), rows)


def qa_stage_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile staged and clean row counts, breaking down dropped rows by reason."""
    sales = Sales(spark, source)
    campaign = Campaign(spark, source)
    feed_tables = [
        (sales.stg_orders, sales.clean_orders, ORDERS),
        (sales.stg_order_items, sales.clean_order_items, ORDER_ITEMS),
        (campaign.stg_contacts, campaign.contacts, CONTACTS),
    ]
    reconciliations = {
        feed.staging_table: staging.reconcile_row_counts(staged_df, clean_df, feed)
        for staged_df, clean_df, feed in feed_tables
    }
    return union_with_source("table_name", reconciliations)


def qa_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report missing or duplicate primary keys in staged orders and order items."""
    sales = Sales(spark, source)
    conflicts = {
        feed.staging_table: staging.find_key_conflicts(df, feed.key)
        for feed, df in {
            ORDERS: sales.stg_orders,
            ORDER_ITEMS: sales.stg_order_items,
        }.items()
    }
    return union_with_source("table_name", conflicts)


def qa_column_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Count staged values that violate length, required-field, format and range constraints."""
    violations = {
        feed.staging_table: staging.count_column_violations(df, feed)
        for feed, df in _read_staging_tables(spark, source).items()
    }
    return union_with_source("table_name", violations)


def dedup_contacts_collated(spark: SparkSession, source: str) -> DataFrame:
    """Find staged contacts that become duplicates ignoring case, accents and trailing spaces."""
    return deduplicate_collated(Campaign(spark, source).stg_contacts).filter(
        "spellings > 1"
    )


def qa_imputed_emails(spark: SparkSession, source: str) -> DataFrame:
    """Count clean orders and customers with an imputed email address."""
    sales = Sales(spark, source)
    return recodes.count_imputed_emails(sales.clean_orders, sales.dim_customers)


def qa_unknown_recode(spark: SparkSession, source: str) -> DataFrame:
    """Count clean contacts with an unknown job."""
    return recodes.count_unknown_jobs(Campaign(spark, source).contacts)


def qa_sentinel_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Report `pdays` ranges to check the never-contacted sentinel is separate from day counts."""
    return recodes.sentinel_ranges(Campaign(spark, source).contacts)


def qa_target_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Report how raw outcome values map to the conversion flag."""
    return recodes.target_mapping(Campaign(spark, source).contacts)


def qa_contact_recodes(spark: SparkSession, source: str) -> DataFrame:
    """Combine the unknown-job, never-contacted sentinel and conversion flag checks."""
    return recodes.contact_recodes(Campaign(spark, source).contacts)


def qa_sales_star_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in the sales fact table and its three dimensions."""
    return Sales(spark, source).star_sizes()


def qa_campaign_star_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in the campaign star schema.

    Clean rows missing from the fact table were dropped in key lookups.
    """
    return Campaign(spark, source).star_sizes()


def qa_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned and null foreign keys in both star schemas and from order items to orders."""
    sales = Sales(spark, source)
    campaign = Campaign(spark, source)
    dimensions = {
        "dim_customers": sales.dim_customers,
        "dim_products": sales.dim_products,
        "dim_date": sales.dim_date,
        "dim_month": campaign.dim_month,
        **campaign.dimensions,
    }
    facts = {"fact_sales": sales.fact_sales, "fact_contacts": campaign.fact_contacts}
    table_keys = sales_star.TABLE_KEYS | campaign_star.KEYS
    reports = {
        name: foreign_key_report(
            fact_df,
            {
                column: dimensions[parent]
                for column, parent in table_keys[name].foreign.items()
            },
        )
        for name, fact_df in facts.items()
    }
    items_report_df = foreign_key_report(
        sales.clean_order_items, {"order_id": sales.clean_orders}
    )
    return union_with_source(
        "child_table", {"clean_order_items": items_report_df, **reports}
    )


def qa_rows_lost_in_joins(spark: SparkSession, source: str) -> DataFrame:
    """Report every clean row silently dropped by joins upstream of the marts, with the reason."""
    sales = Sales(spark, source)
    orders_df = sales.clean_orders
    items_df = sales.clean_order_items
    dropped_by_table = {
        "clean_orders": marts.find_dropped_orders(orders_df, items_df),
        "clean_order_items": marts.find_dropped_order_items(items_df, orders_df),
        "clean_contacts": marts.find_dropped_contacts(
            Campaign(spark, source).clean_contacts
        ),
    }
    return union_with_source("table_name", dropped_by_table)


def qa_kpis_against_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Compare the warehouse KPIs with the dashboard metrics and report the differences."""
    sales = Sales(spark, source)
    fact_df = sales.fact_sales
    if "fact_sales" not in sales.warehouse:
        fact_df = scratch.materialize(fact_df)
    sales_analysis_df = sales.analysis_of(fact_df)
    calls_df = Campaign(spark, source).calls_with(PREVIOUS_OUTCOME_COLUMN)
    return union_by_name(
        [
            marts.reconcile_sales_kpis(fact_df, sales_analysis_df),
            marts.reconcile_campaign_kpis(calls_df),
        ]
    )
