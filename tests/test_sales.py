"""Test sales business rules against hand-computed results on small datasets."""

from datetime import date
from decimal import Decimal as D

import pytest

from starwright.operators.measures import Selection
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sales.measures import SALES_MEASURES
from tests.rows import append_staging_rows, item, order


@pytest.fixture
def sales_of(spark, source):
    def create_sales_catalog(orders, items=()) -> Sales:
        append_staging_rows(source, ORDERS, orders)
        append_staging_rows(source, ORDER_ITEMS, items)
        return Sales(spark, source)

    return create_sales_catalog


def test_cleaning_fills_blanks_and_standardises_text(sales_of):
    blanks = dict.fromkeys(
        ["email", "segment", "status", "signup_date", "discount_pct"], " "
    )
    sales = sales_of(
        [order(customer_id=" 7 ", city="nEW oRVEL", last_name="", **blanks)]
    )
    leading_values = (
        "1",
        "7",
        "Ana",
        "",
        "cliente_7@sindatos.com",
        "New orvel",
        "VELMORA",
    )
    assert sales.clean_orders.collect() == [
        (*leading_values, None, "sin segmento", date(2024, 1, 15), "desconocido", D(0))
    ]


def test_invalid_latest_record_does_not_fall_back_to_older_version(sales_of):
    sales = sales_of(
        [order("1"), order("1", loaded=1, order_date="2024-02-30")],
        [
            item("1"),
            item("1", loaded=1, quantity="0"),
            item("2", unit_price="free", category=""),
        ],
    )
    assert sales.clean_orders.isEmpty()
    assert sales.clean_order_items.collect() == [
        ("2", "1", "3", "Kettle", "sin categoría", 1, 0)
    ]


def test_discount_and_net_revenue_are_rounded_separately(sales_of):
    sales = sales_of(
        [order(discount_pct="5%")],
        [
            item("1", unit_price="10.10"),
            item("2", unit_price="-10.10"),
            item("3", "no such order"),
        ],
    )
    amounts = sales.fact_sales.select(
        "gross_revenue", "discount_amount", "net_revenue"
    ).collect()
    assert sorted(amounts) == [
        (D("-10.10"), D("-0.51"), D("-9.60")),
        (D("10.10"), D("0.51"), D("9.60")),
    ]


def test_order_items_use_latest_dimension_attributes_and_original_price(sales_of):
    later = {"order_date": "2024-03-01", "status": "cancelled"}
    sales = sales_of(
        [
            order("1"),
            order("9", segment="Trade", **later),
            order("10", segment="Silver", **later),
        ],
        [
            item("1", "1", unit_price="5"),
            item("2", "9", category="Audio", unit_price="8"),
        ],
    )
    items_df = sales.vw_sales_analysis.select(
        "segment", "category", "unit_price", "is_valid_sale"
    )
    assert sorted(items_df.collect()) == [
        ("Trade", "Audio", D(5), 1),
        ("Trade", "Audio", D(8), 0),
    ]


def test_date_dimension_includes_days_without_orders(sales_of):
    sales = sales_of(
        [order("1", order_date="2024-2-28"), order("2", order_date="2024-3-1")]
    )
    days = sorted(sales.dim_date.collect())
    assert [day.date_id for day in days] == [20240228, 20240229, 20240301]
    assert days[1][2:] == (2024, 1, 2, "February", 29, "Thursday")


def test_date_dimension_uses_proleptic_gregorian_calendar(sales_of):
    start, end = date(1499, 12, 31), date(1701, 1, 2)
    sales = sales_of(
        [order("1", order_date=str(start)), order("2", order_date=str(end))]
    )
    ordinals = sorted(
        day.toordinal() for (day,) in sales.dim_date.select("full_date").collect()
    )
    assert ordinals == list(range(start.toordinal(), end.toordinal() + 1))


def test_customer_kpis_use_all_orders_for_activity_and_valid_orders_for_value(sales_of):
    orders = [
        order("1", order_date="2024-01-01"),
        order("2", order_date="2024-01-08", status="refunded"),
        order("3", order_date="2024-03-11"),
        order("4", customer_id="8", status=" Devuelto "),
    ]
    sales = sales_of(
        orders, [item("1", "1"), item("2", "2", unit_price="0.05"), item("3", "4")]
    )
    customers = sales.vw_customer_kpis.collect()
    assert {row.customer_id: (row.total_orders, *row[8:]) for row in customers} == {
        "7": (3, 70, D("10.05"), D("5.03"), D("1.29")),
        "8": (1, 0, D(0), None, None),
    }


def test_order_is_counted_in_every_group_containing_its_items(sales_of):
    items_df = sales_of(
        [
            order("1"),
            order("2", status="returned"),
            order("3", order_date="2023-01-01"),
        ],
        [
            item("1"),
            item("2", product_id="4", category="Audio"),
            item("3", "2"),
            item("4", "3"),
        ],
    ).vw_sales_analysis
    by_category_df = SALES_MEASURES.evaluate(
        items_df, by=["category"], slicers={"year": [2024]}
    )
    assert sorted(by_category_df.collect()) == [
        ("Audio", 10, 1, 10, 0),
        ("Kitchen", 20, 2, 10, 0.5),
    ]
    selections = {"years": Selection(by="year"), "none": Selection({"status": []})}
    counts_df = SALES_MEASURES.evaluate_selections(
        items_df, selections, ["total_orders"]
    )
    assert set(counts_df.collect()) == {
        ("none", None, 0),
        ("years", "2023", 1),
        ("years", "2024", 2),
    }
    with pytest.raises(ValueError, match="unknown measures"):
        SALES_MEASURES.evaluate(items_df, ["profit"])
