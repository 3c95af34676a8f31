"""Sales data marts: denormalised order lines and customer KPIs."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.arithmetic import money_sum, rounded_ratio
from starwright.functions.dates import date_parts
from starwright.functions.recoding import flag
from starwright.operators.joins import skew_join
from starwright.operators.measures import Selection, prefilter_by_selections
from starwright.sales.star import (
    ORDER_RECENCY_COLUMNS,
    PERIOD_COLUMN,
    is_valid_sale,
    line_amounts,
)
from starwright.settings import VOID_STATUSES

# The columns of the line-level mart, in the order that dashboards expect.
SALES_ANALYSIS_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "day_of_week_name",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "country",
    "segment",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "status",
    "is_valid_sale",
)
_MONTH_GRAIN_COLUMNS = ("year", "quarter", "month", "month_name")


def sales_analysis(
    fact: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    void_statuses: Collection[str] = VOID_STATUSES,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Enrich order lines, including voided ones, with the latest customer and product attributes.

    Lines with a null customer or product id are dropped. Every non-null foreign key exists in its
    dimension, so omitting a dimension affects only the output columns. Date attributes are cheaper
    to compute than to join. For a stored fact table, month-grain attributes are derived from the
    partition column, so filters on them enable partition pruning. Amounts take more space than
    their inputs, so they are computed after the joins.

    If `selections` is given, lines that can't match any of them are filtered out before each join.
    """
    derived = {
        **date_parts("order_date"),
        "is_valid_sale": flag(is_valid_sale(void_statuses)),
    }
    if products is not None or customers is not None:
        derived |= line_amounts()
    if PERIOD_COLUMN in fact.columns:
        derived |= {
            name: part
            for name, part in date_parts(PERIOD_COLUMN).items()
            if name in _MONTH_GRAIN_COLUMNS
        }

    def prefilter(df: DataFrame) -> DataFrame:
        return (
            prefilter_by_selections(df.withColumns(derived), selections)
            if selections
            else df
        )

    lines = fact.filter("customer_id is not null and product_id is not null")
    lines = lines.drop("product_name", "category")
    if products is not None:
        lines = skew_join(
            prefilter(lines), products.drop("unit_price"), ["product_id"], "left"
        )
    if customers is not None:
        lines = skew_join(prefilter(lines), customers, ["customer_id"], "left")
    lines = lines.withColumns(derived)
    return lines.select(
        *(name for name in SALES_ANALYSIS_COLUMNS if name in lines.columns)
    )


def customer_kpis(
    orders: DataFrame, fact: DataFrame, void_statuses: Collection[str] = VOID_STATUSES
) -> DataFrame:
    """Compute each customer's latest attributes, order activity and lifetime value of valid sales.

    Orders and lines are aggregated to one row per customer first, so the join is one-to-one and
    isn't skewed by high-volume customers.
    """
    attribute_cols = ("first_name", "last_name", "segment", "country")
    activity = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *(
                F.max_by(name, F.struct(*ORDER_RECENCY_COLUMNS)).alias(name)
                for name in attribute_cols
            ),
            F.count("*").alias("total_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    spending = (
        fact.filter(is_valid_sale(void_statuses))
        .groupBy("customer_id")
        .agg(
            money_sum("net_revenue").alias("spent"),
            F.countDistinct("order_id").alias("sales"),
        )
    )
    lifespan_days = F.datediff("last_order_date", "first_order_date")
    frequency = rounded_ratio(F.col("total_orders") * 30, lifespan_days).cast(
        "decimal(22,2)"
    )
    return activity.join(spending, "customer_id", "left").select(
        *activity.columns,
        lifespan_days.alias("customer_lifespan_days"),
        F.coalesce("spent", F.expr("0.00")).alias("lifetime_value"),
        rounded_ratio("spent", "sales").alias("avg_order_value"),
        frequency.alias("purchase_frequency_monthly"),
    )
