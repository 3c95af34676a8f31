"""Approximate sales metrics from sketches, for when exact counts or sorts are too expensive."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.arithmetic import money_sum
from starwright.functions.dates import month_index, month_label
from starwright.operators import sketches
from starwright.sales.star import is_valid_sale
from starwright.settings import VOID_STATUSES


def category_month_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and mergeable order and customer sketches by category and month."""
    return (
        lines.groupBy("category", month_index("order_date").alias("sales_month"))
        .agg(
            money_sum("net_revenue").alias("net_revenue"),
            sketches.distinct_sketch("order_id").alias("orders"),
            sketches.distinct_sketch("customer_id").alias("customers"),
        )
        .withColumn("sales_month", month_label(F.col("sales_month")))
    )


def distinct_rollup(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and customers over a category and month cube."""
    levels = F.lit(["category_month", "category", "month", "all"])
    rollup = summaries.cube("category", "sales_month").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        money_sum("net_revenue").alias("net_revenue"),
        sketches.estimate_distinct_count("orders").alias("approx_orders"),
        sketches.estimate_distinct_count("customers").alias("approx_customers"),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def order_value_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 of valid order values by segment and year."""
    group_cols = ["segment", "year"]
    order_values = (
        lines.filter("is_valid_sale = 1")
        .groupBy(*group_cols, "order_id")
        .agg(money_sum("net_revenue").alias("value"))
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = sketches.observed_percentiles(
        order_values, group_cols, "value", levels, accuracy
    )
    return percentiles.withColumnRenamed("row_count", "total_orders")


def leading_products(
    fact: DataFrame,
    share: Decimal = Decimal("0.005"),
    void_statuses: Collection[str] = VOID_STATUSES,
) -> DataFrame:
    """Find products with at least `share` of valid units sold, without aggregating every product."""
    valid_sales = fact.filter(
        is_valid_sale(void_statuses) & F.col("product_id").isNotNull()
    )
    heavy_hitters = sketches.heavy_hitters(valid_sales, "product_id", "quantity", share)
    return heavy_hitters.toDF("product_id", "approx_units", "total_units")
