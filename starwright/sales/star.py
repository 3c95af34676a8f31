"""The sales star schema: an order-line fact table and SCD Type 1 dimensions on natural keys."""

from collections.abc import Collection
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.operators.constraints import TableKeys
from starwright.operators.dedup import keep_first
from starwright.operators.dimensions import build_calendar, get_latest_attributes
from starwright.operators.joins import skew_join
from starwright.operators.packing import pack, get_packable_columns, unpack
from starwright.settings import VOID_STATUSES

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "city",
    "country",
    "signup_date",
    "segment",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "unit_price")

# Sort keys for selecting the latest order or line; ids are compared as strings.
ORDER_RECENCY_COLUMNS = ("order_date", "order_id")
SALE_RECENCY_COLUMNS = ("order_date", "order_item_id")

# Partition column of the stored fact table: the order date, or the first day of its month.
PERIOD_COLUMN = "order_period"

TABLE_KEYS = {
    "clean_orders": TableKeys("order_id"),
    "clean_order_items": TableKeys("order_item_id"),
    "dim_customers": TableKeys("customer_id"),
    "dim_products": TableKeys("product_id"),
    "dim_date": TableKeys("date_id"),
    "fact_sales": TableKeys(
        "order_item_id",
        {
            "customer_id": "dim_customers",
            "product_id": "dim_products",
            "date_id": "dim_date",
        },
    ),
}


class Type1Dimension(NamedTuple):
    """A dimension that takes each key's `attributes` from its latest row in the `source` table."""

    source: str
    key: str
    recency: tuple[str, str]
    attributes: tuple[str, ...]

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, keeping the recency columns to compare with later rows."""
        candidates = df.select(self.key, *self.attributes, *self.recency).dropna(
            subset=self.key
        )
        packable_cols = get_packable_columns(candidates, but=[self.key, *self.recency])
        latest = keep_first(
            pack(candidates, packable_cols),
            [self.key],
            [F.desc(name) for name in self.recency],
        )
        return unpack(latest, packable_cols).select(*candidates.columns)


STORED_DIMENSIONS = {
    "dim_customers": Type1Dimension(
        "clean_orders", "customer_id", ORDER_RECENCY_COLUMNS, CUSTOMER_ATTRIBUTES
    ),
    "dim_products": Type1Dimension(
        "fact_sales", "product_id", SALE_RECENCY_COLUMNS, PRODUCT_ATTRIBUTES
    ),
}


def is_valid_sale(void_statuses: Collection[str] = VOID_STATUSES) -> Column:
    """Return a predicate matching rows whose order status is not in `void_statuses`."""
    return ~F.col("status").isin(*void_statuses)


def dim_customers(orders: DataFrame) -> DataFrame:
    """Return each customer's attributes from their latest order, regardless of its status."""
    return get_latest_attributes(
        orders, "customer_id", ORDER_RECENCY_COLUMNS, CUSTOMER_ATTRIBUTES
    )


def dim_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each product's name, category and price as of its latest sale."""
    lines = skew_join(items, orders.select("order_id", "order_date"), ["order_id"])
    return get_latest_attributes(
        lines, "product_id", SALE_RECENCY_COLUMNS, PRODUCT_ATTRIBUTES
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per calendar day, from the first order date to the last."""
    return build_calendar(orders, "order_date")


def period_start(period: str) -> Column:
    """Truncate the order date to the start of `period`, either "month" or "day"."""
    return F.col("order_date") if period == "day" else F.trunc("order_date", period)


def build_stored_fact(items: DataFrame, orders: DataFrame, period: str) -> DataFrame:
    """Build the fact table with `PERIOD_COLUMN` and all columns needed to derive `dim_products`."""
    packable_cols = get_packable_columns(items, but=["order_id"])
    lines = unpack(
        skew_join(pack(items, packable_cols), orders, ["order_id"]), packable_cols
    )
    return _select_fact_columns(lines, "product_name", "category").withColumn(
        PERIOD_COLUMN, period_start(period)
    )


def line_amounts() -> dict[str, Column]:
    """Return expressions for an order line's gross revenue, discount and net revenue.

    Discount and net are each rounded from exact values, so net can differ by a cent from gross
    minus discount: 10.10 at 5 percent gives 0.51 and 9.60.
    """
    gross = F.col("quantity") * F.col("unit_price")
    discount = gross * F.col("discount_pct") * Decimal("0.01")
    amounts = {
        "gross_revenue": gross,
        "discount_amount": discount,
        "net_revenue": gross - discount,
    }
    return {
        name: F.round(amount, 2).cast("decimal(22,2)")
        for name, amount in amounts.items()
    }


def derived_columns() -> dict[str, Column]:
    """Return expressions for the fact columns that are computed from other fact columns."""
    return {"date_id": date_key("order_date"), **line_amounts()}


def fact_sales(items: DataFrame, orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Inner join items to orders and return fact rows with `line_amounts` and `extra_cols`."""
    return _select_fact_columns(skew_join(items, orders, ["order_id"]), *extra_cols)


def _select_fact_columns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return lines.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        date_key("order_date").alias("date_id"),
        "quantity",
        "unit_price",
        "discount_pct",
        *(amount.alias(name) for name, amount in line_amounts().items()),
        "status",
        *extra_cols,
    )
