"""History not retained in the star schema: customer versions and revenue restatements."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.arithmetic import MONEY_TYPE, money_sum
from starwright.functions.dates import month_index, month_label
from starwright.operators.constraints import ConstraintViolation
from starwright.operators.dedup import LOADED_AT, keep_first, drop_blank_keys
from starwright.sales import cleaning, star
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.settings import VOID_STATUSES, Settings
from starwright.sources.feeds import Feed

TRACKED_ATTRIBUTES = ("city", "country", "segment")


def customer_history(
    orders: DataFrame, fact: DataFrame, void_statuses: Collection[str] = VOID_STATUSES
) -> DataFrame:
    """Build SCD Type 2 customer history, with the order count and valid revenue of each version.

    A new version starts whenever `TRACKED_ATTRIBUTES` change. Each day's attributes come from its
    highest order id. Orders and lines are first aggregated to daily grain, so window partitions
    contain at most one row per day regardless of a customer's order volume.
    """
    keys = ["customer_id", "order_date"]
    attrs = F.max_by(F.struct(*TRACKED_ATTRIBUTES), "order_id").alias("details")
    daily = (
        orders.dropna(subset="customer_id")
        .groupBy(*keys)
        .agg(attrs, F.count("*").alias("n"))
    )
    valid_sales = fact.filter(star.is_valid_sale(void_statuses))
    daily = daily.join(
        valid_sales.groupBy(*keys).agg(F.sum("net_revenue").alias("revenue")),
        keys,
        "left",
    )

    customer_window = Window.partitionBy("customer_id")
    date_window = customer_window.orderBy("order_date")
    versioned = daily.withColumn(
        "changed", ~F.col("details").eqNullSafe(F.lag("details").over(date_window))
    ).withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
    versions = versioned.groupBy("customer_id", "version_no", "details").agg(
        F.min("order_date").alias("valid_from"),
        F.sum("n").alias("total_orders"),
        F.coalesce(money_sum("revenue"), F.expr("0.00")).alias("net_revenue"),
    )
    valid_to = (
        F.lead("valid_from")
        .over(customer_window.orderBy("version_no"))
        .alias("valid_to")
    )
    scd_cols = "version_no", "valid_from", valid_to
    return versions.select(
        "customer_id", *scd_cols, "details.*", "total_orders", "net_revenue"
    )


def enforce_contiguous_history(history: DataFrame) -> None:
    """Raise unless each customer's validity intervals are contiguous and only the last is open."""
    next_start = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version_no")
    )
    df = history.withColumn("following", next_start)
    if num_invalid := df.filter(
        "not valid_to <=> following or valid_to <= valid_from"
    ).count():
        raise ConstraintViolation(
            f"{num_invalid} customer versions leave a gap or overlap the next"
        )


def _month_end_versions(
    staged: DataFrame, feed: Feed, prefix: str, collated: bool
) -> DataFrame:
    """Return the latest version of each record per load month.

    Each version is valid from `<prefix>_since` to `<prefix>_until`.
    """
    since_col = f"{prefix}_since"
    keyed = drop_blank_keys(cleaning.normalize_ids(staged, feed, collated), feed.key)
    with_load_month = keyed.withColumn(
        since_col, month_index(F.col(LOADED_AT).cast("date"))
    )
    latest = keep_first(
        with_load_month, [feed.key, since_col], [F.desc(LOADED_AT), *feed.columns]
    )
    valid_until = F.lead(since_col).over(
        Window.partitionBy(feed.key).orderBy(since_col)
    )
    return latest.withColumn(f"{prefix}_until", valid_until)


def revenue_restatements(
    staged_orders: DataFrame, staged_items: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compute the changes in each sales month's valid revenue between successive load months.

    Uses deltas to avoid rebuilding monthly snapshots. A line version adds its revenue when its
    validity first overlaps an order version's, and reverses it when either is superseded. The
    running total window operates only on monthly aggregates.
    """
    orders = _month_end_versions(staged_orders, ORDERS, "order", settings.collated)
    items = _month_end_versions(staged_items, ORDER_ITEMS, "line", settings.collated)
    order_validity = ("order_since", "order_until")
    line_validity = ("line_since", "line_until")
    valid_sales = star.fact_sales(
        cleaning.usable_order_items(items, *line_validity),
        cleaning.usable_orders(orders, *order_validity),
        *order_validity,
        *line_validity,
    ).filter(star.is_valid_sale(settings.void_statuses))
    revenue_intervals = valid_sales.select(
        month_index("order_date").alias("sales_month"),
        "net_revenue",
        F.greatest("order_since", "line_since").alias("since"),
        F.least("order_until", "line_until").alias("replaced"),
    ).filter("replaced is null or since < replaced")
    deltas = revenue_intervals.selectExpr(
        "sales_month",
        "stack(2, since, net_revenue, replaced, -net_revenue) as (load_month, amount)",
    )
    by_month = deltas.dropna(subset="load_month").groupBy("load_month", "sales_month")
    revisions = by_month.agg(money_sum("amount").alias("revision")).filter(
        "revision != 0"
    )
    running_total = F.sum("revision").over(
        Window.partitionBy("sales_month").orderBy("load_month")
    )
    return revisions.withColumn("net_revenue", running_total).select(
        *(
            month_label(F.col(name)).alias(name)
            for name in ("load_month", "sales_month")
        ),
        (F.col("net_revenue") - F.col("revision"))
        .cast(MONEY_TYPE)
        .alias("previous_revenue"),
        "net_revenue",
        "revision",
    )
