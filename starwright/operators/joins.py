"""Equi-joins that handle skewed join keys."""

import operator
import uuid
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many shuffle partitions, Spark reports average block sizes by default.
_MAX_EXACT_SIZE_PARTITIONS = 2000

# Temporary prefix for right-side join keys, randomized to avoid collisions with input columns.
_RIGHT_PREFIX = f"_right_{uuid.uuid4().hex[:8]}_"


def _warn_if_skew_unhandled(spark: SparkSession) -> None:
    get_conf = spark.conf.get
    aqe_flags = "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"
    if "false" in map(get_conf, aqe_flags):
        warnings.warn(
            "without adaptive skew joins, one task gets all rows of a hot key"
        )
    elif int(get_conf("spark.sql.shuffle.partitions")) > _MAX_EXACT_SIZE_PARTITIONS:
        if float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) <= 0:
            warnings.warn(
                "set spark.shuffle.accurateBlockSkewedFactor, or hot keys may go unseen"
            )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join whose skewed partitions AQE can split.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A dimension that was just deduplicated on its key
    violates the first condition, and grouping by that key afterwards violates the second; either
    way one task gets every row of the hot key. Joining on both the key and its hash forces
    dedicated shuffles for the join, which satisfies both conditions.

    No join hints are applied: Spark broadcasts a side only if it is below the session's threshold.
    """
    _warn_if_skew_unhandled(left.sparkSession)
    right_aliases = {key: f"{_RIGHT_PREFIX}{key}" for key in join_keys}
    equals = F.equal_null if nulls_match else operator.eq
    conditions = [F.hash(*join_keys) == F.hash(*right_aliases.values())]
    conditions += [
        equals(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
