"""Approximate quartiles of the economic indicators, using a sketch to avoid ranking every call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.campaign.star import INDICATORS
from starwright.runtime import scratch


def estimate_indicator_quartiles(calls: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate indicator quartiles (rank error <= 1 / `accuracy`), with exact cumulative totals."""
    calls = scratch.materialize(calls.select("es_conversion", *INDICATORS))
    indicator_cols = [F.col(name).cast("double").alias(name) for name in INDICATORS]
    unpivoted = calls.unpivot("es_conversion", indicator_cols, "indicator", "value")
    cut_points = (
        unpivoted.groupBy("indicator")
        .agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("cuts"))
        .select("indicator", F.posexplode("cuts").alias("index", "cut"))
    )
    histogram = unpivoted.groupBy("indicator", "value").agg(
        F.count("*").alias("calls"), F.sum("es_conversion").alias("conversions")
    )
    return (
        histogram.join(F.broadcast(cut_points), "indicator")
        .filter("value <= cut")
        .groupBy(
            "indicator",
            (F.col("index") + 1).alias("quartile"),
            F.col("cut").cast("decimal(10,3)").alias("cut_value"),
        )
        .agg(
            F.sum("calls").alias("contacts_up_to"),
            F.sum("conversions").alias("conversions_up_to"),
        )
    )
