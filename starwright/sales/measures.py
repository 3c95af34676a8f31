"""The four measures of the sales dashboard.

Unlike the KPIs, they read the line-level mart, include voided orders and are not rounded.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.arithmetic import fraction, money_sum
from starwright.operators.measures import MeasureSet

SLICERS = ("segment", "country", "category", "year", "status")


def _order_level_aggs() -> list[Column]:
    return [
        money_sum("revenue").alias("revenue"),
        F.count("*").alias("orders"),
        F.count_if(F.col("is_valid_sale") == 0).alias("void_orders"),
    ]


def _summarise(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate via order grain, so two distinct counts become plain counts with one shuffle."""
    grain_cols = dict.fromkeys([*by, "order_id", "is_valid_sale"])
    orders_df = lines.groupBy(*grain_cols).agg(F.sum("net_revenue").alias("revenue"))
    return orders_df.groupBy(*by).agg(*_order_level_aggs())


SALES_MEASURES = MeasureSet(
    summarise=_summarise,
    formulas={
        "net_revenue": lambda: F.col("revenue"),
        "total_orders": lambda: F.coalesce("orders", F.lit(0)),
        "avg_order_value": lambda: fraction("revenue", "orders"),
        "cancellation_ratio": lambda: fraction("void_orders", "orders"),
    },
)


def measures_cube(lines: DataFrame) -> DataFrame:
    """Compute all measures for every combination of slicers, each set to one value or unfiltered.

    `open_slicers` is a bitmask of the unfiltered slicers, with the first slicer as the highest bit.

    A plain cube with distinct counts would shuffle each line 32 times. Only the category varies
    within an order, so orders are pre-aggregated twice, with and without category. Those counts
    are additive across the other four slicers, so the cube is built from the pre-aggregated totals.
    """
    order_slicers = [name for name in SLICERS if name != "category"]
    order_cols = [*order_slicers, "order_id", "is_valid_sale"]
    totals_df = (
        lines.groupingSets(
            [order_cols, [*order_cols, "category"]], *order_cols, "category"
        )
        .agg(
            F.grouping("category").alias("any_category"),
            F.sum("net_revenue").alias("revenue"),
        )
        .groupBy(*SLICERS, "any_category")
        .agg(*_order_level_aggs())
    )
    fixed_cols = ["category", "any_category"]
    bits = [
        F.col("any_category") if name in fixed_cols else F.grouping(name)
        for name in SLICERS
    ]
    bitmask = sum(
        bit.cast("int") * 2**position for position, bit in enumerate(reversed(bits))
    )
    grouping_sets = [
        [*subset, *fixed_cols]
        for size in range(len(order_slicers) + 1)
        for subset in combinations(order_slicers, size)
    ]
    cube_df = totals_df.groupingSets(grouping_sets, *order_slicers, *fixed_cols).agg(
        bitmask.alias("open_slicers"),
        *(F.sum(name).alias(name) for name in ("revenue", "orders", "void_orders")),
    )
    return cube_df.select("open_slicers", *SLICERS, *SALES_MEASURES.columns())
