"""Test that jobs run sequentially on a shared target produce correct rows or a clear error."""

import pytest

from starwright import cli
from starwright.campaign.feeds import CONTACTS
from starwright.plans import sales_build, staging
from starwright.sales import queries as sales
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.streaming.sales import stream_clean_orders
from starwright.streaming.staging import stream_stage_files
from tests.rows import append_received_file, append_staging_rows, call, item, order


@pytest.fixture
def shop(source) -> str:
    """Stage one order, item and call, and write input files with another order and two calls."""
    append_staging_rows(source, ORDERS, [order("1")])
    append_staging_rows(source, ORDER_ITEMS, [item("1", "1")])
    append_staging_rows(source, CONTACTS, [call(age="30")])
    append_received_file(source, ORDERS, [order("2", customer_id="8")])
    append_received_file(source, ORDER_ITEMS, [])
    append_received_file(source, CONTACTS, [call(age="31"), call(age="32")])
    return source


def row_counts(totals_df) -> dict[str, int]:
    return dict(totals_df.select("view_name", "row_count").collect())


def test_stream_rejects_files_already_staged_by_batch_load(spark, shop, target):
    staging.load_orders_csv(spark, shop, target)
    with pytest.raises(Exception, match="already staged files"):
        stream_stage_files(spark, shop, target)
    assert Sales(spark, target).stg_orders.count() == 1


def test_resumed_build_does_not_treat_single_load_as_completed_staging(
    spark, tmp_path, target
):
    old_source = str(tmp_path / "old")
    new_source = str(tmp_path / "new")
    append_received_file(old_source, ORDER_ITEMS, [item(unit_price="10.00")])
    append_received_file(new_source, ORDER_ITEMS, [item(unit_price="99.00")])
    append_received_file(new_source, ORDERS, [order()])
    staging.load_order_items_csv(spark, old_source, target)
    staging.load_orders_csv(spark, new_source, target)
    customers_df = sales_build.sales_warehouse_rebuild(
        spark, new_source, target, resume=True
    )
    assert [row.lifetime_value for row in customers_df.collect()] == [99]


def test_customer_dimension_reads_streamed_clean_orders(spark, shop, target):
    stream_clean_orders(spark, shop, target)
    assert [
        row.customer_id for row in sales.dim_customers(spark, target).collect()
    ] == ["7"]


def test_queries_and_merges_reuse_sales_build_settings(spark, source, target):
    append_staging_rows(
        source, ORDERS, [order("É1", customer_id="A"), order("b", customer_id="a ")]
    )
    append_staging_rows(
        source, ORDER_ITEMS, [item("1", "e1"), item("2", "B", unit_price="5")]
    )
    append_received_file(
        source, ORDERS, [order("B", 1, customer_id="a", status="refunded")]
    )
    options = [
        "--already-staged",
        "--collated",
        "--void-statuses",
        "Refunded",
        "--fact-period",
        "day",
    ]
    cli.main(
        ["build", "sales", "--source", source, "--target", target, *options], spark
    )
    cli.main(["merge", "sales", "--source", source, "--target", target], spark)
    customers_df = sales.vw_customer_kpis(spark, target)
    assert customers_df.select(
        "customer_id", "total_orders", "lifetime_value"
    ).collect() == [("a", 2, 10)]
    assert sales.kpi_cancellation_rate(spark, target).collect() == [(2, 1, 50)]
