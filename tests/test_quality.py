"""Test data quality reports against hand-computed results on small datasets."""

from starwright.campaign.feeds import CONTACTS
from starwright.operators.dedup import deduplicate_collated
from starwright.quality import marts, staging
from starwright.sales.cleaning import clean_order_items, clean_orders
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from tests.rows import call, item, order, create_staging_df


def test_reconciliation_accounts_for_every_staged_row(spark):
    duplicates = [
        order("1"),
        order(" 1"),
        order("2"),
        order("2", loaded=1, order_date="soon"),
    ]
    df = create_staging_df(
        spark, ORDERS, [*duplicates, order(" "), order(None), order(None)]
    )
    assert staging.reconcile_row_counts(df, clean_orders(df), ORDERS).first() == (
        7,
        3,
        2,
        1,
        1,
    )


def test_key_conflicts_report_whether_load_time_resolves_them(spark):
    resolved = [order("1", city="a"), order("1", loaded=1), order("1 ", loaded=1)]
    tied = [
        order("2", city=None),
        order("2", loaded=1, city=None),
        order("2", loaded=1, city=""),
    ]
    df = create_staging_df(spark, ORDERS, [*resolved, *tied, order("3"), order("")])
    assert set(staging.find_key_conflicts(df, "order_id").collect()) == {
        ("1", "duplicate", 3, 2, 1),
        ("2", "duplicate", 3, 2, 2),
        (None, "missing", 1, 1, 1),
    }


def test_value_can_violate_multiple_rules(spark):
    quantities = ["9" * 21, "0", "2.0", " ", None, "1"]
    df = create_staging_df(
        spark, ORDER_ITEMS, [item(quantity=raw) for raw in quantities] + [item(" ")]
    )
    violations_df = staging.count_column_violations(df, ORDER_ITEMS).filter(
        "violations > 0"
    )
    assert set(violations_df.collect()) == {
        ("order_item_id", "required", 1),
        ("quantity", "too_long", 1),
        ("quantity", "malformed", 1),
        ("quantity", "out_of_range", 2),
    }


def test_dropped_rows_report_first_applicable_reason(spark):
    orders = [order("1", customer_id=""), order("2", customer_id=None), order("3")]
    items = [item(order_id, order_id, product_id=None) for order_id in "129"] + [
        item("kept")
    ]
    orders_df = clean_orders(create_staging_df(spark, ORDERS, orders))
    items_df = clean_order_items(create_staging_df(spark, ORDER_ITEMS, items))
    reasons = dict(marts.find_dropped_order_items(items_df, orders_df).collect())
    assert reasons == {"1": "null_product", "2": "null_customer", "9": "no_order"}
    assert marts.find_dropped_orders(orders_df, items_df).collect() == [
        ("3", "no_lines")
    ]


def test_collated_deduplication_merges_spellings_but_not_nulls_or_shifted_fields(spark):
    duplicates = [
        call(job="cafe"),
        call(job="cafe"),
        call(1, job="café"),
        call(1, job="CAFÉ "),
    ]
    distinct = [call(job=job) for job in (" cafe", None, "", "null")]
    distinct += [call(job='a","b', marital="c"), call(job="a", marital='b","c')]
    records = deduplicate_collated(
        create_staging_df(spark, CONTACTS, duplicates + distinct)
    ).collect()
    assert len(records) == 1 + len(distinct)
    assert [(row.job, *row[-2:]) for row in records if row.row_count > 1] == [
        ("CAFÉ ", 3, 4)
    ]
