"""Read-only sales queries over a source folder, which holds staging tables or a built warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.measures import (
    Selection,
    Slicers,
    matches_slicers,
    selected_columns,
)
from starwright.sales import anomalies, baskets, customers, estimates, history, reports
from starwright.sales.catalog import Sales
from starwright.sales.measures import SALES_MEASURES, SLICERS, measures_cube

# The dashboard's saved selections; the last shows the card values when no rows match.
SAVED_SELECTIONS = {
    "core": Selection(
        {"segment": ["Gold", "Silver"], "year": [2024, 2025]}, by="category"
    ),
    "market": Selection(
        {
            "country": ["VELMORA", "QUESSANY"],
            "category": ["Kitchen", "Outdoor", "Audio"],
            "status": ["completed", "returned"],
        },
        by="segment",
    ),
    "nothing": Selection({"year": [1900]}),
}


def _get_filtered_lines(
    spark: SparkSession, source: str, *columns: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the line-level mart filtered by `slicers`, with the dimensions that hold `columns`."""
    slicers = slicers or {}
    return (
        Sales(spark, source).lines(*columns, *slicers).filter(matches_slicers(slicers))
    )


def _evaluate_measure(
    spark: SparkSession,
    source: str,
    name: str,
    by: Sequence[str],
    slicers: Slicers | None,
) -> DataFrame:
    return SALES_MEASURES.evaluate(
        _get_filtered_lines(spark, source, *by, slicers=slicers), [name], by
    )


def _bind_kpi_to_fact(kpi_fn: Callable[..., DataFrame]) -> Callable[[Sales], DataFrame]:
    return lambda sales: kpi_fn(
        sales.fact_sales, void_statuses=sales.settings.void_statuses
    )


# KPI functions that take a catalog, keyed by export name.
KPIS = {}


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer, with the attributes from their latest order."""
    return Sales(spark, source).dim_customers


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per product, with the name, category and price from its latest sale."""
    return Sales(spark, source).dim_products


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per calendar day, from the first order date to the last."""
    return Sales(spark, source).dim_date


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return gross revenue, discount and net revenue for each order line."""
    return Sales(spark, source).fact_sales


def vw_sales_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return the line-level mart: each sale with its date, customer and product attributes."""
    return Sales(spark, source).vw_sales_analysis


def vw_customer_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer mart: orders, lifespan, lifetime value, order value and frequency."""
    return Sales(spark, source).vw_customer_kpis


def kpi_revenue_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue totals before and after discounts and cancellations."""
    return KPIS["revenue_totals"](Sales(spark, source))


def kpi_average_order_value(spark: SparkSession, source: str) -> DataFrame:
    """Return the average net revenue per valid order."""
    return KPIS["average_order_value"](Sales(spark, source))


def kpi_sales_volume(spark: SparkSession, source: str) -> DataFrame:
    """Return order, unit and distinct product counts for valid sales."""
    return KPIS["sales_volume"](Sales(spark, source))


def kpi_cancellation_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of orders that were cancelled or returned."""
    return KPIS["cancellation_rate"](Sales(spark, source))


def kpi_monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return valid net revenue per month, with its running total and month-on-month growth."""
    return KPIS["monthly_growth"](Sales(spark, source))


def measure_net_revenue(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("year", "status"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return net revenue for any grouping and slicers; by default per year and order status."""
    return reports.revenue_by(
        _get_filtered_lines(spark, source, *by, slicers=slicers), *by
    )


def measure_order_count(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("category",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Count distinct orders for any grouping and slicers; by default per category they contain."""
    return _evaluate_measure(spark, source, "total_orders", by, slicers)


def measure_order_value(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("country", "year"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return net revenue per order for any grouping and slicers; defaults to country and year."""
    return _evaluate_measure(spark, source, "avg_order_value", by, slicers)


def measure_cancellation_ratio(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("discount_pct",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the share of voided orders for any grouping and slicers; by default per discount."""
    return _evaluate_measure(spark, source, "cancellation_ratio", by, slicers)


def slice_sales(
    spark: SparkSession,
    source: str,
    selections: Mapping[str, Selection] | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the sales measures for several selections of slicers and grouping in one pass."""
    selections = selections or SAVED_SELECTIONS
    lines = Sales(spark, source).lines(
        *selected_columns(selections), selections=selections
    )
    return SALES_MEASURES.evaluate_selections(lines, selections, measures)


def sales_measures_cube(spark: SparkSession, source: str) -> DataFrame:
    """Precompute the sales measures for every single-value combination of the five slicers."""
    return measures_cube(_get_filtered_lines(spark, source, *SLICERS))


def report_sales_cards(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the overview cards: net revenue, orders, average order value, cancellation ratio."""
    return SALES_MEASURES.evaluate(_get_filtered_lines(spark, source, slicers=slicers))


def report_revenue_over_time(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the revenue trend at year, quarter, month and day level."""
    return reports.revenue_over_time(
        _get_filtered_lines(spark, source, slicers=slicers)
    )


def report_revenue_by_segment(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return net revenue per customer segment, based on each customer's latest segment."""
    return measure_net_revenue(spark, source, ["segment"], slicers)


def report_revenue_by_geography(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return net revenue per country and city, based on each customer's latest address."""
    return measure_net_revenue(spark, source, ["country", "city"], slicers)


def report_category_month_matrix(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Pivot net revenue with categories as rows and the twelve months as columns."""
    return reports.category_month_matrix(
        _get_filtered_lines(spark, source, "category", slicers=slicers)
    )


def report_top_products(
    spark: SparkSession, source: str, slicers: Slicers | None = None, ranks: int = 5
) -> DataFrame:
    """Return the best-selling products by units, overall and per country and year."""
    sales = Sales(spark, source)
    slicers = slicers or {}
    lines = sales.lines("country", *slicers).filter(matches_slicers(slicers))
    return reports.get_top_selling_products(lines, sales.dim_products, ranks)


def report_customer_value(spark: SparkSession, source: str) -> DataFrame:
    """Return purchase frequency and lifetime value per customer, with their quartile in each."""
    return customers.value_quartiles(Sales(spark, source).vw_customer_kpis)


def revenue_kept_by_category_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the revenue retained after discounts and cancellations, per category and month."""
    return reports.revenue_retention(_get_filtered_lines(spark, source, "category"))


def revenue_by_collated_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per segment and category, using collation to group spelling variants."""
    return reports.revenue_by_collated_labels(
        _get_filtered_lines(spark, source, "segment", "category")
    )


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue as restated each month end by late, corrected and cancelled orders."""
    sales = Sales(spark, source)
    return history.revenue_restatements(
        sales.stg_orders, sales.stg_order_items, sales.settings
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find products that share at least three valid orders, with confidence and lift for offers."""
    return _bind_kpi_to_fact(baskets.bought_together)(Sales(spark, source))


def customer_cohort_value(spark: SparkSession, source: str) -> DataFrame:
    """Return repeat purchases and value per customer for each first-order month cohort."""
    sales = Sales(spark, source)
    void_statuses = sales.settings.void_statuses
    return customers.cohort_value(
        sales.vw_customer_kpis, sales.fact_sales, void_statuses
    )


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer IDs linked by shared email addresses, with their combined lifetime value."""
    sales = Sales(spark, source)
    return customers.identity_groups(sales.vw_customer_kpis, sales.clean_orders)


def customer_value_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign customers to four clusters by purchase frequency and lifetime value."""
    return customers.value_clusters(Sales(spark, source).vw_customer_kpis)


def daily_revenue_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag anomalies in each category's daily revenue, adjusted for trend, weekday and season."""
    sales = Sales(spark, source)
    return anomalies.daily_revenue_anomalies(sales.lines("category"), sales.dim_date)


def approx_order_value_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, which the average doesn't show."""
    return estimates.order_value_percentiles(
        _get_filtered_lines(spark, source, "segment")
    )


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the products that account for at least 0.5% of units in valid sales."""
    return _bind_kpi_to_fact(estimates.leading_products)(Sales(spark, source))
