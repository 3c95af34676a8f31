"""Aggregations based on sketches, whose size doesn't grow with the data."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import skew_join
from starwright.runtime import scratch

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
WEIGHT_BUCKETS = 2**14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Aggregate sketches from `distinct_sketch` into an estimated distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def heavy_hitters(
    df: DataFrame, key_col: str, weight_col: str, min_share: Decimal
) -> DataFrame:
    """Return (`key_col`, `weight_col`, `total`) for keys with at least `min_share` of the total.

    Weights must be positive. The first pass sums them into a fixed number of hash buckets. A heavy
    hitter's bucket must also reach the threshold, and at most 1 / `min_share` buckets can, so the
    second pass aggregates only their keys. There are no false negatives, and weights are exact.
    """
    bucket = F.xxhash64(key_col).bitwiseAND(WEIGHT_BUCKETS - 1)
    bucketed_df = df.select(key_col, weight_col, bucket.alias("_bucket"))
    meets_threshold = F.col(weight_col) >= F.col("total") * min_share
    heavy_buckets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumn("total", F.sum(weight_col).over(Window.partitionBy()))
        .filter(meets_threshold)
        .select("_bucket", "total")
    )
    candidates_df = bucketed_df.join(F.broadcast(heavy_buckets_df), "_bucket")
    totals_df = candidates_df.groupBy(key_col, "total").agg(
        F.sum(weight_col).alias(weight_col)
    )
    return totals_df.filter(meets_threshold).select(key_col, weight_col, "total")


def observed_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Compute `row_count` and `percentiles` per group, with relative rank error <= 1 / `accuracy`.

    The sketch uses doubles, which can't represent every large decimal. A second pass maps each
    estimate back to its exact source value, so every result occurs in the data.
    """
    df = scratch.checkpoint(df.select(*by, value_col))
    double_value = F.col(value_col).cast("double")
    estimates_df = df.groupBy(*by).agg(
        F.percentile_approx(double_value, list(percentiles.values()), accuracy).alias(
            "_estimates"
        )
    )
    exact_values = [
        F.min(
            F.when(double_value == F.col("_estimates")[index], F.col(value_col))
        ).alias(name)
        for index, name in enumerate(percentiles)
    ]
    joined_df = skew_join(df, estimates_df, by, nulls_match=True)
    return joined_df.groupBy(*by).agg(F.count("*").alias("row_count"), *exact_values)
