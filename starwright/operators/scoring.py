"""Train and save binary classifiers, score with the saved model, and evaluate on held-out rows."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.frames import union_by_name

HELD_OUT_COL = "held_out"

# Feature hashing fixes the model size at any cardinality and handles null and unseen categories.
NUM_HASHED_FEATURES = 2**13

# Each iteration is a pass over the data, and a tighter tolerance barely changes the ranking.
_TOLERANCE = 1e-3

# A task reads its examples on every pass. Feature vectors are about twenty times their on-disk
# size, so input file splits are a poor guide to partition size.
EXAMPLES_PER_TASK = 250_000

_WEIGHT_COL = "_weight"
_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class Examples:
    """A dataset with a `key`, a `held_out` flag and a 0/1 `label`; all other columns are features.

    String features are treated as categorical, and numeric features as continuous.
    """

    rows: DataFrame
    key: str
    label: str

    @classmethod
    def select(
        cls,
        rows: DataFrame,
        key: str,
        label: str,
        held_out: Column,
        features: Mapping[str, Column],
    ) -> "Examples":
        """Build a dataset by selecting the key, held-out flag, label and features from `rows`."""
        feature_exprs = (feature.alias(name) for name, feature in features.items())
        return cls(
            rows.select(key, held_out.alias(HELD_OUT_COL), label, *feature_exprs),
            key,
            label,
        )

    @property
    def features(self) -> list[str]:
        """The names of the feature columns."""
        return [
            name
            for name in self.rows.columns
            if name not in (self.key, HELD_OUT_COL, self.label)
        ]


def _repartition_for_training(rows: DataFrame, key: str) -> DataFrame:
    """Repartition large inputs to at most about `EXAMPLES_PER_TASK` rows per partition.

    The partition count is rounded up to a multiple of the default parallelism.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if row_count <= EXAMPLES_PER_TASK:
        return rows
    return rows.repartition(
        math.ceil(row_count / EXAMPLES_PER_TASK / parallelism) * parallelism, key
    )


def train(examples: Examples, path: str, l2_penalty: float = 1e-3) -> None:
    """Fit a logistic regression on the rows that aren't held out and save it to `path`.

    One featureless example per class is added with negligible weight, so the fit is defined even
    when the training set is empty or has only one class.
    """
    train_df = _repartition_for_training(
        examples.rows.filter(~F.col(HELD_OUT_COL)), examples.key
    )
    train_df = train_df.withColumn(_WEIGHT_COL, F.lit(1.0))
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias(examples.label),
        F.lit(_PRIOR_WEIGHT).alias(_WEIGHT_COL),
    )
    hasher = FeatureHasher(
        inputCols=examples.features,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    classifier = LogisticRegression(
        labelCol=examples.label,
        weightCol=_WEIGHT_COL,
        regParam=l2_penalty,
        tol=_TOLERANCE,
    )
    Pipeline(stages=[hasher, classifier]).fit(union_by_name([train_df, prior_df])).save(
        path
    )


def score(examples: Examples, path: str, name: str) -> DataFrame:
    """Score with the saved model, returning key, `held_out`, label and probability (as `name`)."""
    scored_df = PipelineModel.load(path).transform(examples.rows)
    probability = vector_to_array(F.col("probability"))[1]
    return scored_df.select(
        examples.key, HELD_OUT_COL, examples.label, probability.alias(name)
    )


def evaluate_held_out(
    scores_df: DataFrame, label_col: str, name: str
) -> dict[str, float | int | None]:
    """Compute ranking and calibration metrics on the held-out rows."""
    held_out_df = scores_df.filter(HELD_OUT_COL)
    metrics = held_out_df.agg(
        F.count("*").alias("rows"),
        F.avg(label_col).alias("outcome_ratio"),
        F.avg(name).alias("mean_score"),
        F.avg(F.pow(F.col(name) - F.col(label_col), 2)).alias("brier_score"),
    ).first()
    auc = None
    if metrics.rows and 0 < metrics.outcome_ratio < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=name, labelCol=label_col
        )
        auc = evaluator.evaluate(held_out_df)
    return {**metrics.asDict(), "area_under_roc": auc}
