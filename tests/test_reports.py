"""Test reports against hand-computed results on small datasets with ties and nulls."""

from decimal import Decimal

import pytest

from starwright.campaign import queries as campaign
from starwright.campaign.feeds import CONTACTS
from starwright.quality import queries as quality
from starwright.sales import queries as sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from tests.rows import append_staging_rows, call, item, order


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Stage five calls and orders worth 30, 10.01, 40 (cancelled) and 5 (no customer)."""
    source = str(tmp_path_factory.mktemp("shop"))
    customer_b = {"customer_id": "b", "segment": "gold", "country": None}
    orders = [
        order("1", customer_id="a"),
        order("2", customer_id="a", order_date="2024-03-02", discount_pct="50"),
        order("3", status="cancelled", **customer_b),
        order("4", customer_id=None),
        order("without lines", **customer_b),
    ]
    kettle = {"product_id": "k"}
    vase = {"product_id": "v", "product_name": "Vase", "category": "Décor"}
    items = [
        item("1", "1", unit_price="15", **kettle),
        item("2", "1", quantity="3", unit_price="5", **vase),
        item("3", "2", quantity="2", unit_price="10.01", **kettle),
        item("4", "3", quantity="4", **kettle),
        item("5", "4", unit_price="5", **vase),
    ]
    calls = [
        call(duration="60", y="yes", poutcome="success"),
        call(duration="61", y="yes", campaign="2"),
        call(duration=None, campaign="2", poutcome="success"),
        call(duration="30", campaign=None),
        call(duration="0", contact="landline"),
    ]
    for feed, rows in {ORDERS: orders, ORDER_ITEMS: items, CONTACTS: calls}.items():
        append_staging_rows(source, feed, rows)
    return source


def collect_row_set(df) -> set[tuple]:
    """Collect rows into a set, converting decimals to floats for comparison with literals."""
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in df.collect()
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_average_order_value(spark, shop):
    assert collect_row_set(sales.kpi_average_order_value(spark, shop)) == {(15.00,)}


def test_sales_cube(spark, shop):
    cube_df = sales.sales_measures_cube(spark, shop)
    assert collect_row_set(
        cube_df.filter("open_slicers in (23, 27, 31)").drop("avg_order_value")
    ) == {
        (23, None, "VELMORA", None, None, None, 40.01, 2, 0),
        (23, None, None, None, None, None, 40.00, 1, 1),
        (27, None, None, "Kitchen", None, None, 65.01, 3, 1 / 3),
        (27, None, None, "Décor", None, None, 15.00, 1, 0),
        (31, None, None, None, None, None, 80.01, 3, 1 / 3),
    }


def test_top_products_share_tied_ranks(spark, shop):
    assert collect_row_set(sales.report_top_products(spark, shop)) == {
        ("all", None, None, 1, "k", "Kettle", 7),
        ("all", None, None, 2, "v", "Vase", 3),
        ("country_year", "VELMORA", 2024, 1, "k", "Kettle", 3),
        ("country_year", "VELMORA", 2024, 1, "v", "Vase", 3),
        ("country_year", None, 2024, 1, "k", "Kettle", 4),
    }


def test_cohort_value(spark, shop):
    assert collect_row_set(sales.customer_cohort_value(spark, shop)) == {
        ("2024-01", 0, 2, 1, 30.00, 15.00),
        ("2024-01", 2, 2, 1, 10.01, 20.01),
    }


def test_retained_revenue_by_category_month(spark, shop):
    assert collect_row_set(sales.revenue_kept_by_category_month(spark, shop)) == {
        ("Décor", "2024-01", 15, 0, 0, 15, 100, 1, 15),
        ("Kitchen", "2024-01", 55, 0, 40, 15, 27.27, 1, 15),
        ("Kitchen", "2024-03", 20.02, 10.01, 0, 10.01, 50, 1, 25.01),
    }


def test_revenue_by_collated_labels(spark, shop):
    assert collect_row_set(sales.revenue_by_collated_labels(spark, shop)) == {
        ("Gold", "Kitchen", 65.01, 3, 2),
        ("Gold", "Décor", 15.00, 1, 1),
    }


def test_slicer_can_select_null(spark, shop):
    assert collect_row_set(
        sales.report_revenue_by_segment(spark, shop, {"country": [None]})
    ) == {("gold", 40)}


def test_any_staging_table_can_be_previewed(spark, shop):
    preview_df = quality.qa_preview(spark, shop, rows=2, table="stg_order_items")
    assert collect_row_set(preview_df.select("row_no", "order_item_id")) == {
        (1, "1"),
        (2, "2"),
    }


def test_duration_by_outcome(spark, shop):
    assert collect_row_set(campaign.kpi_duration_by_outcome(spark, shop)) == {
        ("Conversión", 2, 1.01, 61),
        ("Sin conversión", 3, 0.25, 15),
    }


def test_conversion_by_attempt_limit(spark, shop):
    assert collect_row_set(campaign.conversion_by_attempt_limit(spark, shop)) == {
        ("mobile", 1, 1, 1, 100, 0.5, 0.2),
        ("mobile", 2, 2, 1, 50, 1, 1),
        ("landline", 1, 1, 0, 0, None, 1),
    }


def test_campaign_cube(spark, shop):
    cube_df = campaign.campaign_measures_cube(spark, shop)
    assert collect_row_set(
        cube_df.filter("open_slicers in (11, 13, 15)").drop("mean_minutes")
    ) == {
        (11, None, "success", None, None, 2, 1, 0.5, 0.5),
        (11, None, "nonexistent", None, None, 3, 1, 1 / 3, 0.5),
        (13, None, None, "mobile", None, 4, 2, 0.5, 0.5),
        (13, None, None, "landline", None, 1, 0, 0, 0),
        (15, None, None, None, None, 5, 2, 0.4, 0.5),
    }


def test_kpis_against_dashboard(spark, shop):
    assert collect_row_set(quality.qa_kpis_against_dashboard(spark, shop)) == {
        ("net_revenue", 85.01, 80.01, -5, False),
        ("orders", 3, 3, 0, True),
        ("order_value", 15.00, 26.67, 11.67, False),
        ("cancellation_pct", 25.00, 33.33, 8.33, False),
        ("contacts", 5, 5, 0, True),
        ("conversions", 2, 2, 0, True),
        ("conversion_pct", 40, 40, 0, True),
    }


def test_top_profiles_by_euribor_quartile(spark, source):
    groups = [
        ("1", "a", 30, 6),
        ("1", "b", 30, 18),
        ("2", "b", 30, 3),
        ("2", "a", 30, 3),
        ("3", "a", 31, 0),
        ("3", "b", 29, 29),
        ("4", "a", 60, 0),
    ]
    calls = [
        call(
            euribor3m=rate,
            job=job,
            duration=str(n),
            y="yes" if n < conversion_count else "no",
        )
        for rate, job, call_count, conversion_count in groups
        for n in range(call_count)
    ]
    append_staging_rows(source, CONTACTS, calls)
    top_profiles_df = campaign.top_profiles_by_euribor_quartile(spark, source)
    columns = (
        "cuartil_euribor",
        "profile_rank",
        "trabajo",
        "tasa_conversion_pct",
        "round(lift, 9)",
    )
    assert collect_row_set(top_profiles_df.selectExpr(*columns)) == {
        (1, 1, "b", 60, 1.5),
        (1, 2, "a", 20, 0.5),
        (2, 1, "a", 10, 1),
        (2, 2, "b", 10, 1),
        (3, 1, "a", 0, 0),
        (4, 1, "a", 0, None),
    }
