"""Tests for customer history, revenue restatements and market basket analysis.

Expected results are computed by hand or by brute force.
"""

import random
from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from starwright.operators.constraints import ConstraintViolation
from starwright.plans.sales_build import customer_history_build
from starwright.sales import baskets, history, queries
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from tests.rows import append_staging_rows, item, order, table


def test_customer_history_versions_every_change_including_reverts(
    spark, source, target
):
    orders = [
        order("1", order_date="2024-01-01"),
        order("10", order_date="2024-02-01", city="Loses the day"),
        order("2", order_date="2024-02-01", city=None, status="cancelled"),
        order("3", order_date="2024-03-01", city=None),
        order("4", order_date="2024-04-01"),
        order("5", customer_id=None),
    ]
    append_staging_rows(source, ORDERS, orders)
    append_staging_rows(
        source, ORDER_ITEMS, [item(key, key) for key in ("1", "10", "2", "3", "5")]
    )
    history_df = customer_history_build(spark, source, target)
    assert sorted(
        Sales(spark, target).customer_history.drop("country", "segment").collect()
    ) == [
        ("7", 1, date(2024, 1, 1), date(2024, 2, 1), "Orvel", 1, 10),
        ("7", 2, date(2024, 2, 1), date(2024, 4, 1), None, 3, 20),
        ("7", 3, date(2024, 4, 1), None, "Orvel", 1, 0),
    ]
    with pytest.raises(ConstraintViolation):
        history.enforce_contiguous_history(history_df.filter("version_no != 2"))


def test_late_arriving_and_corrected_records_restate_monthly_revenue(spark, source):
    march, april, may, june = 0, 30, 60, 90
    orders = [
        order("1", march),
        order("1", may, order_date="2024-02-01"),
        order("2", april, status="cancelled"),
        order("2", april + 1),
        order("2", june, order_date="spoilt"),
    ]
    items = [
        item("1", "1", march),
        item("1", "1", june),
        *[item("2", "2", unit_price="5")] * 2,
    ]
    append_staging_rows(source, ORDERS, orders)
    append_staging_rows(source, ORDER_ITEMS, items)
    assert sorted(queries.revenue_restatements(spark, source).collect()) == [
        ("2024-03", "2024-01", 0, 10, 10),
        ("2024-04", "2024-01", 10, 15, 5),
        ("2024-05", "2024-01", 15, 5, -10),
        ("2024-05", "2024-02", 0, 10, 10),
        ("2024-06", "2024-01", 5, 0, -5),
    ]


def test_bought_together_is_exact_without_expanding_largest_baskets(spark):
    rng = random.Random(1)
    orders = [
        range(5000),
        range(4000),
        *(rng.choices(range(25), k=4) for _ in range(60)),
    ]
    items = [
        (str(n), str(product), "completed")
        for n, basket in enumerate(orders)
        for product in basket
    ]
    items += [
        ("void", "1", "returned"),
        ("void", "2", "returned"),
        ("empty", None, "completed"),
    ]
    fact_df = table(spark, "order_id string, product_id string, status string", items)

    itemsets = [
        {str(product) for product in basket if product < 25} for basket in orders
    ]
    support = Counter(product for basket in itemsets for product in basket)
    pair_support = Counter(
        pair for basket in itemsets for pair in permutations(basket, 2)
    )
    assert {row[:2]: row[2:] for row in baskets.bought_together(fact_df).collect()} == {
        (a, b): pytest.approx(
            (n, n / support[a], n / support[a] / (support[b] / len(itemsets)))
        )
        for (a, b), n in pair_support.items()
        if n >= 3
    }
