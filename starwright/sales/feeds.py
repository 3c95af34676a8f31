"""Sales feed definitions: orders, with customer attributes as of the order, and order lines."""

from starwright.functions.parsing import (
    DateFormat,
    DecimalFormat,
    PercentageFormat,
    IntegerFormat,
)
from starwright.sources.feeds import Feed, Field

ORDERS = Feed(
    name="orders",
    staging_table="stg_orders",
    lines_table="order_csv_lines",
    delimiter=",",
    key="order_id",
    # Order file schema, with the maximum length of each column.
    fields=(
        Field("order_id", 20, required=True),
        Field("customer_id", 20),
        Field("first_name", 100),
        Field("last_name", 100),
        Field("email", 150),
        Field("city", 100),
        Field("country", 100),
        Field("signup_date", 20, DateFormat()),
        Field("segment", 50),
        Field("order_date", 20, DateFormat(), required=True),
        Field("status", 30),
        Field("discount_pct", 20, PercentageFormat()),
    ),
)

ORDER_ITEMS = Feed(
    name="order_items",
    staging_table="stg_order_items",
    lines_table="order_item_csv_lines",
    delimiter=",",
    key="order_item_id",
    # Order line file schema, with the maximum length of each column.
    fields=(
        Field("order_item_id", 20, required=True),
        Field("order_id", 20, required=True),
        Field("product_id", 20),
        Field("product_name", 150),
        Field("category", 100),
        Field("quantity", 20, IntegerFormat(1, 2**31 - 1)),
        Field("unit_price", 20, DecimalFormat(10, 2)),
    ),
)
