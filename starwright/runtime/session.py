"""A Spark session tuned for the warehouse jobs.

These settings only affect performance; jobs produce the same results with any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that can't be changed after the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Queries share their cleaning stages; a larger codegen cache lets them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set in the cluster configuration.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Let AQE prefer shuffled hash join to sort-merge join when no partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("starwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
