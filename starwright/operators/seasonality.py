"""A least-squares baseline with trend, weekday and month effects for any number of daily series.

All series share one calendar and therefore one design matrix. Its 20x20 normal matrix is inverted
once; each series' coefficients are then a fixed linear map of 20 sums aggregated in Spark.
"""

import json
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.runtime import scratch
from starwright.runtime.parallel import run_in_parallel

# Order of model terms: the trend, then Monday to Sunday, then January to December.
_FIRST_WEEKDAY, _FIRST_MONTH, _TERMS = 1, 8, 20


def fit_seasonal_baseline(
    observed_df: DataFrame,
    calendar: DataFrame,
    series_col: str,
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Return the observed and fitted (`expected`) value for each series and `calendar` date.

    `observed_df` must have at most one row per series and date; missing dates count as 0.
    `calendar` must contain `date_col` and have no gaps.
    """
    epoch_day = F.unix_date(date_col)
    weekday = _FIRST_WEEKDAY + F.weekday(date_col)
    month = _FIRST_MONTH + F.month(date_col) - 1
    observed_df, (first_day, last_day, normal_inverse) = run_in_parallel(
        observed_df.sparkSession,
        partial(
            scratch.checkpoint, observed_df.select(series_col, date_col, value_col)
        ),
        partial(_invert_normal_matrix, calendar, epoch_day, weekday, month),
    )
    scaled_time = (epoch_day - first_day) / max(last_day - first_day, 1)

    value = F.col(value_col).cast("double")
    terms = F.array(
        F.struct(F.lit(0).alias("term"), (value * scaled_time).alias("part")),
        F.struct(weekday.alias("term"), value.alias("part")),
        F.struct(month.alias("term"), value.alias("part")),
    )
    sums_df = (
        observed_df.select(series_col, F.inline(terms))
        .groupBy(series_col, "term")
        .agg(F.sum("part").alias("part"))
        # Prevent coalescing of these small partitions: each series later explodes to a row per day.
        .repartition(
            observed_df.sparkSession.sparkContext.defaultParallelism, series_col
        )
        .groupBy(series_col)
        .agg(F.sort_array(F.collect_list(F.struct("term", "part"))).alias("sums"))
    )
    coefficients = F.transform(
        F.from_json(F.lit(json.dumps(normal_inverse.tolist())), "array<array<double>>"),
        lambda row: F.aggregate(
            "sums", F.lit(0.0), lambda acc, x: acc + row[x.term] * x.part
        ),
    )
    dates = F.sequence(
        F.date_from_unix_date(F.lit(first_day)), F.date_from_unix_date(F.lit(last_day))
    )
    weights = F.col("weights")
    expected_df = (
        sums_df.select(series_col, coefficients.alias("weights"))
        .withColumn(date_col, F.explode(dates))
        .withColumn(
            "expected", weights[0] * scaled_time + weights[weekday] + weights[month]
        )
        .drop("weights")
    )
    return expected_df.join(observed_df, [series_col, date_col], "left").select(
        series_col,
        date_col,
        F.coalesce(value_col, F.lit(0)).alias(value_col),
        "expected",
    )


def _invert_normal_matrix(
    calendar: DataFrame, number: Column, weekday: Column, month: Column
) -> tuple[int, int, np.ndarray]:
    """Return the first and last epoch day and the pseudo-inverse of the normal matrix.

    Time is scaled to [0, 1] to keep the matrix well conditioned. The terms are collinear, but
    fitted values are the same for every solution. At most 84 rows are collected to the driver.
    """
    group_stats = (
        calendar.groupBy(weekday, month)
        .agg(
            F.count("*"), F.avg(number), F.var_pop(number), F.min(number), F.max(number)
        )
        .collect()
    )
    first_day = min((row[-2] for row in group_stats), default=0)
    last_day = max((row[-1] for row in group_stats), default=0)
    span = max(last_day - first_day, 1)
    normal_matrix = np.zeros((_TERMS, _TERMS))
    for weekday_term, month_term, num_days, mean, variance, _, _ in group_stats:
        mean_features = np.zeros(_TERMS)
        mean_features[[0, weekday_term, month_term]] = (mean - first_day) / span, 1, 1
        normal_matrix += num_days * np.outer(mean_features, mean_features)
        normal_matrix[0, 0] += num_days * variance / span**2
    return (
        first_day,
        last_day,
        np.linalg.pinv(normal_matrix, rcond=1e-10, hermitian=True),
    )
