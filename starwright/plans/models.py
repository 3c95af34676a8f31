"""Jobs that persist models and sketches built from the marts and compute results from them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starwright.campaign.catalog import Campaign
from starwright.campaign.conversion_models import propensity_examples
from starwright.operators import scoring
from starwright.sales import estimates
from starwright.sales.catalog import Sales
from starwright.sales.risk import build_cancellation_examples
from starwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _train_and_score(
    warehouse: Warehouse, name: str, examples: scoring.Examples, score_col: str
) -> DataFrame:
    """Train a model and commit it with its scores and metrics as output, table and note `name`."""
    with warehouse.transaction(name) as txn:
        model_path = txn.replace_output(name)
        scoring.train(examples, model_path)
        scores_df = txn.replace(name, scoring.score(examples, model_path, score_col))
        txn.notes[name] = scoring.evaluate_held_out(
            scores_df, examples.label, score_col
        )
    log.info("%s on held-out rows: %s", name, warehouse.notes[name])
    return scores_df


def conversion_propensity_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each call's conversion probability from pre-call features to prioritize contacts."""
    examples = propensity_examples(Campaign(spark, source).vw_campaign_analysis)
    warehouse = Campaign.open_warehouse(spark, target)
    return _train_and_score(warehouse, "conversion_propensity", examples, "score")


def order_cancellation_risk(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each order's cancellation or return risk with a model trained on earlier orders."""
    examples = build_cancellation_examples(Sales(spark, source).vw_sales_analysis)
    warehouse = Sales.open_warehouse(spark, target)
    return _train_and_score(warehouse, "cancellation_risk", examples, "risk")


def approx_distinct_orders_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store sketches per category and month, then estimate distinct orders and customers."""
    summaries_df = estimates.category_month_summaries(
        Sales(spark, source).lines("category")
    )
    with Sales.open_warehouse(spark, target).transaction("summaries") as txn:
        return estimates.distinct_rollup(
            txn.replace("category_month_summaries", summaries_df)
        )
