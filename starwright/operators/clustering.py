"""Feature scaling and k-means as Spark aggregations, without collecting points to the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnStats:
    """A column's mean and population standard deviation."""

    mean: float
    stddev: float

    def standardise(self, value: Column) -> Column:
        """Return the z-score of `value`, or 0 if the column is constant."""
        return (value - self.mean) / self.stddev if self.stddev else F.lit(0.0)


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the mean and standard deviation of each double column in a single pass."""
    stats_row = df.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name), F.min(name), F.max(name))
            for name in columns
        )
    ).first()
    return {
        name: (
            ColumnStats(min_val or 0.0, 0.0)
            if min_val == max_val
            else ColumnStats(mean, stddev)
        )
        for name, (mean, stddev, min_val, max_val) in zip(columns, stats_row)
    }


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    initial_assignment: Column,
    max_iterations: int,
) -> Column:
    """Run Lloyd's algorithm and return the final cluster assignment as a column expression.

    Starting from `initial_assignment` keeps cluster IDs stable across runs, and MLlib's estimator
    doesn't support this. Each iteration scans `df` once to compute the new centroids and count
    reassigned points, so `df` should be materialized. Clusters that become empty are dropped.
    """
    current = initial_assignment
    previous = F.lit(None)
    for _ in range(max_iterations):
        reassigned_count = F.count_if(~F.col("_cluster").eqNullSafe(F.col("_previous")))
        cluster_stats = (
            df.select(
                *feature_cols, current.alias("_cluster"), previous.alias("_previous")
            )
            .groupBy("_cluster")
            .agg(reassigned_count, F.array(*map(F.avg, feature_cols)))
            .collect()
        )
        if not any(reassigned for _, reassigned, _ in cluster_stats):
            break
        centroids = {cluster_id: centroid for cluster_id, _, centroid in cluster_stats}
        current, previous = _nearest_centroid(centroids, feature_cols), current
    return current


def _nearest_centroid(
    centroids: Mapping[int, Sequence[float]], feature_cols: Sequence[str]
) -> Column:
    """Return the cluster ID of the nearest centroid, breaking ties by lowest ID."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        distance = " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        candidates.append(
            f"named_struct('distance', {distance}, 'cluster', {cluster_id})"
        )
    return F.expr(f"array_min(array({', '.join(candidates)})).cluster")
