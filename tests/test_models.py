"""Test estimates and fitted models against brute-force NumPy results or held-out data."""

import numpy as np
import pandas as pd
import pytest
from starwright.campaign import queries as campaign
from starwright.campaign.conversion_models import DRIVER_FEATURES
from starwright.campaign.feeds import CONTACTS
from starwright.plans import models
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from tests.comparison import Result, collect, run_sql, parametrize_queries
from tests.rows import append_staging_rows, call, item, order


def sql_to_pandas(source: str, sql: str) -> pd.DataFrame:
    return as_pandas(run_sql(source, sql))


def as_pandas(result: Result) -> pd.DataFrame:
    return pd.DataFrame(result.records())


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


def group_mean_auc(df: pd.DataFrame, label_col: str, group_cols: list[str]) -> float:
    """Return the holdout ROC AUC of a baseline that predicts each group's training mean."""
    train_df = df[~df.held_out]
    holdout_df = df[df.held_out]
    means = train_df.groupby(group_cols)[label_col].mean().rename("guess")
    predictions = holdout_df.join(means, on=group_cols).guess.fillna(
        train_df[label_col].mean()
    )
    return area_under_roc(holdout_df[label_col], predictions)


def assert_rank_is_near(
    values: pd.Series, estimate, quantile: float, relative_error: float
):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


@pytest.mark.parametrize(
    ("outcomes", "odds"), [("no no", []), ("no yes no", [1.0] * 7)]
)
def test_weights_require_both_classes_and_ignore_constant_features(
    spark, source, outcomes, odds
):
    append_staging_rows(
        source,
        CONTACTS,
        [call(job=str(n), y=y) for n, y in enumerate(outcomes.split())],
    )
    weights = campaign.conversion_driver_weights(spark, source).collect()
    assert [row.odds_ratio for row in weights] == odds


def test_propensity_ignores_holdout_labels_and_call_duration(spark, source):
    calls = [
        call(n, duration=str(n), y="yes" if n % 5 == 0 else "no") for n in range(1, 21)
    ]
    append_staging_rows(source, CONTACTS, [{**row, "campaign": None} for row in calls])
    (score,) = {
        row.score
        for row in models.conversion_propensity_scores(spark, source).collect()
    }
    assert 0 <= score < 0.02


@parametrize_queries(
    models.order_cancellation_risk,
    models.conversion_propensity_scores,
    on=["odd_source"],
)
def test_scores_stay_calibrated_on_extreme_values(result):
    assert all(0 <= score <= 1 for *_, score in result.rows)
    labels, scores = np.array(
        [rest for _, held_out, *rest in result.rows if not held_out]
    ).T
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_orders_are_scored_with_empty_training_set(spark, source):
    append_staging_rows(source, ORDERS, [order(country=None)])
    append_staging_rows(source, ORDER_ITEMS, [item(unit_price="-3")])
    (row,) = models.order_cancellation_risk(spark, source).collect()
    assert row.held_out and 0 <= row.risk <= 1
