"""Cross-layer checks: rows dropped by joins, and KPI reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.campaign import kpis as campaign_kpis
from starwright.campaign.measures import CAMPAIGN_MEASURES
from starwright.campaign.star import fact_rejection_reason
from starwright.functions.arithmetic import MONEY_TYPE, rounded_percent, rounded_ratio
from starwright.operators.frames import cross_join_aggregates
from starwright.operators.joins import skew_join
from starwright.sales import kpis as sales_kpis
from starwright.sales.measures import SALES_MEASURES


def _find_dropped_rows(df: DataFrame, key: str, reason: Column) -> DataFrame:
    reasons_df = df.select(
        F.col(key).cast("string").alias("row_id"), reason.alias("reason")
    )
    return reasons_df.filter(F.col("reason").isNotNull())


def find_dropped_orders(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return clean orders that have no matching clean order items."""
    unmatched_df = orders_df.join(
        items_df.select("order_id").distinct(), "order_id", "left_anti"
    )
    return _find_dropped_rows(unmatched_df, "order_id", F.lit("no_lines"))


def find_dropped_order_items(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return clean order items dropped from the item-level mart, with the first matching reason."""
    order_lookup_df = orders_df.select(
        "order_id", "customer_id", F.lit(True).alias("has_order")
    )
    reason = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("product_id").isNull(), "null_product")
    )
    return _find_dropped_rows(
        skew_join(items_df, order_lookup_df, ["order_id"], "left"),
        "order_item_id",
        reason,
    )


def find_dropped_contacts(contacts_df: DataFrame) -> DataFrame:
    """Return clean contacts dropped from the call-level mart, with the first matching reason."""
    return _find_dropped_rows(contacts_df, "contacto_id", fact_rejection_reason())


def _compared(
    metrics_df: DataFrame, comparisons: dict[str, tuple[str, Column]]
) -> DataFrame:
    """Unpivot a row of aggregates into one KPI-to-dashboard comparison per metric.

    `comparisons` maps each metric to its KPI column name and dashboard expression.
    """
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(kpi_column).cast(MONEY_TYPE).alias("kpi_value"),
            dashboard_expr.cast(MONEY_TYPE).alias("dashboard_value"),
        )
        for metric, (kpi_column, dashboard_expr) in comparisons.items()
    ]
    return metrics_df.select(F.inline(F.array(*metric_structs))).selectExpr(
        "*",
        "dashboard_value - kpi_value as difference",
        "dashboard_value <=> kpi_value as agrees",
    )


def reconcile_sales_kpis(fact_df: DataFrame, sales_analysis_df: DataFrame) -> DataFrame:
    """Compare the sales KPIs with the dashboard metrics.

    Differences can be legitimate: the dashboard includes voided sales and excludes order items
    with no customer or product.
    """
    metrics_df = cross_join_aggregates(
        [
            sales_kpis.revenue_totals(fact_df).select("total_net_revenue"),
            sales_kpis.sales_volume(fact_df).select("total_orders"),
            sales_kpis.average_order_value(fact_df),
            sales_kpis.cancellation_rate(fact_df).select("cancellation_rate_pct"),
            SALES_MEASURES.summarise(sales_analysis_df, ()),
        ]
    )
    comparisons = {
        "net_revenue": ("total_net_revenue", F.col("revenue")),
        "orders": ("total_orders", F.col("orders")),
        "order_value": ("average_order_value", rounded_ratio("revenue", "orders")),
        "cancellation_pct": (
            "cancellation_rate_pct",
            rounded_percent("void_orders", "orders"),
        ),
    }
    return _compared(metrics_df, comparisons)


def reconcile_campaign_kpis(calls_df: DataFrame) -> DataFrame:
    """Compare the overall conversion KPI with the dashboard metrics, which must match it."""
    metrics_df = cross_join_aggregates(
        [
            campaign_kpis.overall_conversion(calls_df),
            CAMPAIGN_MEASURES.summarise(calls_df, ()),
        ]
    )
    dashboard_rate = F.coalesce(rounded_percent("conversions", "calls"), F.lit(0))
    comparisons = {
        "contacts": ("total_contactos", F.col("calls")),
        "conversions": ("total_conversiones", F.col("conversions")),
        "conversion_pct": ("tasa_conversion_global_pct", dashboard_rate),
    }
    return _compared(metrics_df, comparisons)
