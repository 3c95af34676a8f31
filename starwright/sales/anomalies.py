"""Detect anomalies in daily category revenue against a seasonal baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.seasonality import fit_seasonal_baseline
from starwright.sales.reports import revenue_by

# Tolerance that prevents rounding errors in a perfect fit from being flagged as anomalies.
HALF_A_CENT = 0.005


def daily_revenue_anomalies(
    lines: DataFrame, calendar: DataFrame, rmse_multiplier: float = 3.0
) -> DataFrame:
    """Compare each category's daily valid revenue to a trend, weekday and month baseline.

    A day is flagged as a 'rise' or 'drop' if its absolute residual exceeds `rmse_multiplier` times
    the category's RMSE. Each window partition contains only one category's daily aggregates.
    """
    valid_sales = lines.filter("is_valid_sale = 1").withColumnRenamed(
        "order_date", "full_date"
    )
    daily_revenue = revenue_by(valid_sales, "category", "full_date")
    fitted = fit_seasonal_baseline(
        daily_revenue, calendar, "category", "full_date", "net_revenue"
    )
    residual = F.col("net_revenue").cast("double") - F.col("expected")
    rmse = F.sqrt(F.avg(residual * residual).over(Window.partitionBy("category")))
    threshold = HALF_A_CENT + rmse_multiplier * rmse
    anomaly = (
        F.when(residual > threshold, "rise")
        .when(residual < -threshold, "drop")
        .otherwise("none")
    )
    return fitted.withColumn("anomaly", anomaly).withColumnRenamed(
        "expected", "expected_revenue"
    )
