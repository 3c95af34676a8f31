"""Market basket analysis: find products that are frequently bought together."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.arithmetic import fraction
from starwright.operators.joins import skew_join
from starwright.runtime import scratch
from starwright.runtime.parallel import run_in_parallel
from starwright.sales.star import is_valid_sale
from starwright.settings import VOID_STATUSES


def bought_together(
    fact: DataFrame, min_orders: int = 3, void_statuses: Collection[str] = VOID_STATUSES
) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least `min_orders` valid orders.

    Each pair is returned in both directions. Two pruning steps reduce the candidate pairs without
    changing the result. First, products in fewer than `min_orders` orders are dropped. Second, the
    `min_orders` - 1 largest baskets are excluded from the self-join, since a frequent pair must
    also occur outside them. Each product keeps an array of the excluded baskets that contain it,
    and the size of the two arrays' intersection is added back to the pair's count.
    """
    valid_sales = fact.filter(is_valid_sale(void_statuses)).dropna(subset="product_id")
    basket_items = scratch.materialize(
        valid_sales.select("order_id", "product_id").distinct()
    )
    sizes = basket_items.groupBy("order_id").count()
    num_baskets, largest_baskets = run_in_parallel(
        fact.sparkSession,
        sizes.count,
        lambda: sizes.orderBy(F.desc("count")).take(min_orders - 1),
    )
    in_largest = F.col("order_id").isin([basket.order_id for basket in largest_baskets])
    products = basket_items.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.sort_array(F.collect_list(F.when(in_largest, F.col("order_id")))).alias(
            "largest"
        ),
    )
    frequent_products = products.filter(F.col("orders") >= min_orders)
    candidates = skew_join(
        basket_items.filter(~in_largest), frequent_products, ["product_id"]
    )
    left, right = (
        candidates.select("order_id", F.struct(*products.columns).alias(n))
        for n in "ab"
    )
    pairs = (
        skew_join(left, right, ["order_id"])
        .filter("a.product_id < b.product_id")
        .groupBy("a", "b")
        .count()
        .selectExpr(
            "a", "b", "count + size(array_intersect(a.largest, b.largest)) as shared"
        )
        .filter(F.col("shared") >= min_orders)
    )
    lift_denominator = F.col("a.orders").cast("double") * F.col("b.orders")
    return pairs.selectExpr("shared", "stack(2, a, b, b, a) as (a, b)").select(
        "a.product_id",
        F.col("b.product_id").alias("with_product_id"),
        F.col("shared").alias("orders_together"),
        fraction("shared", "a.orders").alias("confidence"),
        fraction(F.col("shared") * float(num_baskets), lift_denominator).alias("lift"),
    )
