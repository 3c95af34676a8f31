"""Aggregations for the sales charts. Each reads the line-level mart, including voided sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.arithmetic import money_sum, rounded_percent
from starwright.functions.dates import MONTH_CODES, month_index, month_label
from starwright.functions.text import collation_key
from starwright.operators.ranking import top_n_by_dense_rank
from starwright.runtime import scratch


def revenue_by(lines: DataFrame, *columns: str) -> DataFrame:
    """Sum net revenue per group. It is additive, so needs no pre-aggregation to order grain."""
    return lines.groupBy(*columns).agg(money_sum("net_revenue").alias("net_revenue"))


def revenue_over_time(lines: DataFrame) -> DataFrame:
    """Return net revenue per year, quarter, month and day, rolled up from the daily totals."""
    period_starts = {
        level: F.trunc("order_date", level) for level in ("year", "quarter", "month")
    }
    periods = [
        F.struct(F.lit(level).alias("level"), start.alias("period_start"))
        for level, start in {**period_starts, "day": F.col("order_date")}.items()
    ]
    daily = revenue_by(lines, "order_date").select(
        F.inline(F.array(*periods)), "net_revenue"
    )
    return revenue_by(daily, "level", "period_start")


def category_month_matrix(lines: DataFrame) -> DataFrame:
    """Pivot net revenue to one row per category and one column per month of the year."""
    month_aggs = [
        F.sum(F.when(F.col("month") == month, F.col("net_revenue"))).alias(
            f"net_{code}"
        )
        for month, code in enumerate(MONTH_CODES, start=1)
    ]
    return revenue_by(lines, "category", "month").groupBy("category").agg(*month_aggs)


def get_top_selling_products(
    lines: DataFrame, products: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return the top products by dense rank of units sold, overall and per country and year.

    Product names are joined after aggregation to avoid shuffling the order lines.
    """
    market_keys = ["country", "year"]
    scope = F.when(F.grouping("year") == 1, "all").otherwise("country_year")
    unit_totals = (
        lines.groupBy(*market_keys, "product_id")
        .agg(F.sum("quantity").alias("units"))
        .groupingSets(
            [["product_id"], [*market_keys, "product_id"]], *market_keys, "product_id"
        )
        .agg(scope.alias("scope"), F.sum("units").alias("units"))
    )
    joined = unit_totals.join(
        products.select("product_id", "product_name"), "product_id"
    )
    ranked = top_n_by_dense_rank(
        joined, "units", "sales_rank", max_rank, by=["scope", *market_keys]
    )
    return ranked.select(
        "scope", *market_keys, "sales_rank", "product_id", "product_name", "units"
    )


def revenue_retention(lines: DataFrame) -> DataFrame:
    """Return the revenue retained after discounts and cancellations, per category and month."""

    def sum_net_revenue(is_valid_sale: int):
        condition = F.col("is_valid_sale") == is_valid_sale
        return money_sum(F.when(condition, F.col("net_revenue")).otherwise(0))

    totals = lines.groupBy(
        "category", month_index("order_date").alias("sales_month")
    ).agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("discount_amount").alias("discount_amount"),
        sum_net_revenue(0).alias("lost_revenue"),
        sum_net_revenue(1).alias("kept_revenue"),
    )
    rank_window = Window.partitionBy("sales_month").orderBy(F.desc("kept_revenue"))
    cumulative_window = Window.partitionBy("category").orderBy("sales_month")
    return totals.withColumns(
        {
            "kept_pct": rounded_percent("kept_revenue", "gross_revenue"),
            "rank_in_month": F.dense_rank().over(rank_window),
            "cumulative_kept": F.sum("kept_revenue").over(cumulative_window),
        }
    ).withColumn("sales_month", month_label(F.col("sales_month")))


def revenue_by_collated_labels(lines: DataFrame) -> DataFrame:
    """Aggregate sales per segment and category, ignoring case, accents and trailing spaces.

    Each label is shown in its most frequent spelling. One pass over the lines yields both the
    totals per exact pair of labels and the distinct orders per collated pair.
    """
    labels = {"segment": "segment_key", "category": "category_key"}
    keys = list(labels.values())
    with_keys = lines.withColumns(
        {key: collation_key(label) for label, key in labels.items()}
    )
    summary = scratch.checkpoint(
        with_keys.groupingSets(
            [[*keys, *labels], [*keys, "order_id"]], *keys, *labels, "order_id"
        )
        .agg(
            (F.grouping("order_id") == 1).alias("spelled"),
            F.count("*").alias("lines"),
            F.sum("net_revenue").alias("revenue"),
        )
        .groupBy(*keys, *labels, "spelled")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in ("lines", "revenue")),
        )
    )
    is_variant = F.col("spelled")
    report = summary.groupBy(*keys).agg(
        money_sum(F.when(is_variant, F.col("revenue"))).alias("net_revenue"),
        F.sum(F.when(~is_variant, F.col("n"))).alias("total_orders"),
        F.count_if(is_variant).alias("spellings"),
    )
    for label, key in labels.items():
        counts = (
            summary.filter(is_variant)
            .groupBy(key, label)
            .agg(F.sum("lines").alias("lines"))
        )
        most_frequent = F.min_by(label, F.struct(-F.col("lines"), label)).alias(label)
        report = report.join(counts.groupBy(key).agg(most_frequent), key)
    return report.select(*labels, "net_revenue", "total_orders", "spellings")
