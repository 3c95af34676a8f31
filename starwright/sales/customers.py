"""Customer value analysis: quartiles, clustering, cohorts and identity resolution."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.arithmetic import fraction, money_sum, rounded_ratio
from starwright.functions.dates import month_index, month_label
from starwright.functions.recoding import flag
from starwright.operators.clustering import k_means, compute_column_stats
from starwright.operators.components import find_connected_components
from starwright.operators.joins import skew_join
from starwright.operators.ranking import assign_ntiles
from starwright.runtime import scratch
from starwright.sales.cleaning import has_imputed_email
from starwright.sales.star import is_valid_sale
from starwright.settings import VOID_STATUSES

FREQUENCY = "purchase_frequency_monthly"
VALUE = "lifetime_value"


def value_quartiles(customer_kpis: DataFrame) -> DataFrame:
    """Assign customers to lifetime value and purchase frequency quartiles, where 4 is highest."""
    df = customer_kpis.select(
        "customer_id",
        "first_name",
        "last_name",
        "segment",
        FREQUENCY,
        VALUE,
        "avg_order_value",
    )
    for output_col, measure in {
        "value_quartile": VALUE,
        "frequency_quartile": FREQUENCY,
    }.items():
        df = assign_ntiles(
            df, measure, "customer_id", output_col, tiles=4, keep=df.columns
        )
    return df


def value_clusters(customer_kpis: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Assign up to four k-means clusters using standardised log frequency and log value.

    Clusters are initialised from the quadrants around the mean: 1 is low frequency and low value,
    2 is high frequency, 3 is high value, and 4 is high in both.
    """
    features = {"x": FREQUENCY, "y": VALUE}
    log_features = [
        F.log1p(F.greatest(F.col(source_col).cast("double"), F.lit(0.0))).alias(name)
        for name, source_col in features.items()
    ]
    points = scratch.materialize(
        customer_kpis.select("customer_id", VALUE, *log_features)
    )
    points = points.withColumns(
        {
            name: stats.standardise(F.col(name))
            for name, stats in compute_column_stats(points, [*features]).items()
        }
    )
    quadrant = 1 + flag(F.col("x") > 0) + 2 * flag(F.col("y") > 0)
    clustered = points.withColumn(
        "cluster", k_means(points, [*features], quadrant, max_iterations)
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"),
        fraction(F.sum(VALUE), F.count("*")).alias("cluster_mean_value"),
    )
    return clustered.join(F.broadcast(cluster_stats), "cluster").select(
        "customer_id", *cluster_stats.columns
    )


def cohort_value(
    customer_kpis: DataFrame,
    fact: DataFrame,
    void_statuses: Collection[str] = VOID_STATUSES,
) -> DataFrame:
    """Compute monthly active customers, revenue and cumulative value by first-order cohort."""
    cohorts = customer_kpis.select(
        "customer_id", month_index("first_order_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_customers")
    )
    customer_months = (
        fact.filter(is_valid_sale(void_statuses))
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    cohort_activity = (
        customer_months.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            (F.col("month") - F.col("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("net_revenue").alias("net_revenue"),
        )
    )
    running_total = F.sum("net_revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        month_label(F.col("cohort_month")).alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        "net_revenue",
        rounded_ratio(running_total, "cohort_customers").alias("value_per_customer"),
    )


def identity_groups(customer_kpis: DataFrame, orders: DataFrame) -> DataFrame:
    """Link customer ids that share non-imputed emails, adding group size and lifetime value."""
    edges = orders.filter((F.col("customer_id") != "") & ~has_imputed_email())
    components = find_connected_components(edges, "customer_id", "email")
    members = scratch.checkpoint(
        customer_kpis.join(components, "customer_id", "left").select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            VALUE,
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), money_sum(VALUE).alias("group_lifetime_value")
    )
    return skew_join(members.drop(VALUE), group_stats, ["group_id"])
