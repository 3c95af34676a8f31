"""The clean layer: one typed, standardised row per order and per order line.

Deduplication runs before validation. If the latest version of a record is invalid, the record is
dropped, because older versions no longer reflect the source system.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import collation_key, default_if_blank, sentence_case
from starwright.operators.dedup import (
    deduplicate_latest,
    deduplicate_latest_stored,
    drop_blank_keys,
)
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources.feeds import Feed

# Default values for a blank segment, status, category or email address.
NO_SEGMENT = "sin segmento"
UNKNOWN_STATUS = "desconocido"
NO_CATEGORY = "sin categoría"
IMPUTED_EMAIL_PREFIX = "cliente_"
IMPUTED_EMAIL_DOMAIN = "@sindatos.com"


@cache
def order_rules() -> Mapping[str, Column]:
    """Return the cleaning expressions for staged orders, keyed by output column."""
    imputed_email = F.concat(
        F.lit(IMPUTED_EMAIL_PREFIX), F.trim("customer_id"), F.lit(IMPUTED_EMAIL_DOMAIN)
    )
    return {
        "customer_id": F.trim("customer_id"),
        "first_name": sentence_case("first_name"),
        "last_name": sentence_case("last_name"),
        "email": default_if_blank(F.lower("email"), imputed_email),
        "city": sentence_case("city"),
        "country": F.upper(F.trim("country")),
        "signup_date": ORDERS.parse("signup_date"),
        "segment": default_if_blank("segment", NO_SEGMENT),
        "order_date": ORDERS.parse("order_date"),
        "status": F.lower(default_if_blank("status", UNKNOWN_STATUS)),
        "discount_pct": F.coalesce(ORDERS.parse("discount_pct"), F.expr("0.00")),
    }


@cache
def order_item_rules() -> Mapping[str, Column]:
    """Return the cleaning expressions for staged order lines, keyed by output column."""
    return {
        "product_id": F.trim("product_id"),
        "product_name": F.trim("product_name"),
        "category": default_if_blank("category", NO_CATEGORY),
        "quantity": ORDER_ITEMS.parse("quantity"),
        "unit_price": F.coalesce(ORDER_ITEMS.parse("unit_price"), F.expr("0.00")),
    }


def has_imputed_email() -> Column:
    """Return a predicate matching clean rows whose email address is an imputed placeholder."""
    return F.col("email").endswith(IMPUTED_EMAIL_DOMAIN)


def usable_orders(latest: DataFrame, *carried: str) -> DataFrame:
    """Apply the cleaning rules and drop orders without a valid date, which all reports require."""
    columns = (rule.alias(name) for name, rule in order_rules().items())
    return latest.select("order_id", *columns, *carried).filter(
        F.col("order_date").isNotNull()
    )


def usable_order_items(latest: DataFrame, *carried: str) -> DataFrame:
    """Clean order lines, keeping those with an order id and a positive quantity, at any price."""
    columns = (rule.alias(name) for name, rule in order_item_rules().items())
    typed = drop_blank_keys(latest, "order_id").select(
        "order_item_id", "order_id", *columns, *carried
    )
    return typed.filter(F.col("quantity").isNotNull())


VALID_ROW_FILTERS = {ORDERS: usable_orders, ORDER_ITEMS: usable_order_items}


def normalize_ids(staged: DataFrame, feed: Feed, collated: bool) -> DataFrame:
    """Replace ids with their collation keys if `collated`, so that downstream join keys match."""
    id_cols = [name for name in feed.columns if name.endswith("_id")]
    return (
        staged.withColumns({name: collation_key(name) for name in id_cols})
        if collated
        else staged
    )


def get_latest_records(
    staged: DataFrame, feed: Feed, collated: bool = False
) -> DataFrame:
    """Deduplicate on the feed's key, keeping the latest version of each record."""
    return deduplicate_latest(normalize_ids(staged, feed, collated), feed.key)


def clean_stored_staging(
    staged: DataFrame, feed: Feed, collated: bool, scratch_dir: str
) -> DataFrame:
    """Clean a stored staging table. Read the result once, while `scratch_dir` still exists."""
    normalized = normalize_ids(staged, feed, collated)
    return VALID_ROW_FILTERS[feed](
        deduplicate_latest_stored(normalized, feed.key, scratch_dir)
    )


def clean_orders(staged: DataFrame, collated: bool = False) -> DataFrame:
    """Return one clean row per order, based on its latest staged version."""
    return usable_orders(get_latest_records(staged, ORDERS, collated))


def clean_order_items(staged: DataFrame, collated: bool = False) -> DataFrame:
    """Clean the latest staged version of each order line, even if its order hasn't arrived yet."""
    return usable_order_items(get_latest_records(staged, ORDER_ITEMS, collated))
