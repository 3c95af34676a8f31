"""Conversion models: explanatory odds ratios and features for propensity scoring."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.campaign import star
from starwright.operators.clustering import compute_column_stats
from starwright.operators.frames import literal_rows
from starwright.operators.regression import fit_logistic_weights
from starwright.operators.scoring import Examples
from starwright.runtime import scratch

DRIVER_FEATURES = (
    "duracion_minutos",
    "campana_actual_contactos",
    "contactos_previos",
    "es_cliente_nuevo",
    "edad",
    "tasa_euribor_3m",
    "indice_confianza_consumidor",
)
WEIGHTS_SCHEMA = (
    "driver string, driver_mean double, driver_stddev double, odds_ratio double"
)


def fit_driver_odds_ratios(calls: DataFrame, reg_param: float = 0.0005) -> DataFrame:
    """Fit a logistic regression and return adjusted odds ratios per feature standard deviation.

    Calls with missing features are excluded. The result is empty unless both classes are present.
    """
    feature_cols = [F.col(name).cast("double").alias(name) for name in DRIVER_FEATURES]
    complete_cases = scratch.materialize(
        calls.select("es_conversion", *feature_cols)
    ).dropna()
    stats = compute_column_stats(complete_cases, DRIVER_FEATURES)
    standardised = complete_cases.withColumns(
        {name: stats[name].standardise(F.col(name)) for name in DRIVER_FEATURES}
    )
    weights = (
        fit_logistic_weights(standardised, "es_conversion", DRIVER_FEATURES, reg_param)
        or {}
    )
    rows = [
        (name, stats[name].mean, stats[name].stddev, math.exp(weight))
        for name, weight in weights.items()
    ]
    return literal_rows(calls.sparkSession, StructType.fromDDL(WEIGHTS_SCHEMA), rows)


def propensity_examples(calls: DataFrame, hold_out_every: int = 5) -> Examples:
    """Build one labelled example per call using only features available before the call.

    Call duration is the strongest predictor, but is excluded to avoid target leakage.
    """
    categorical_cols = (
        "grupo_etario",
        *star.PROFILE_ATTRIBUTES[1:],
        *star.CAMPAIGN_ATTRIBUTES,
    )
    features = {
        **{name: F.lower(F.trim(name)) for name in categorical_cols},
        "attempts": F.log1p("campana_actual_contactos"),
        "earlier_contacts": F.log1p("contactos_previos"),
        "is_new_client": F.col("es_cliente_nuevo").cast("double"),
        "employment_change": F.col("tasa_var_empleo").cast("double"),
        "interest_rate": F.col("tasa_euribor_3m").cast("double"),
        "confidence": F.col("indice_confianza_consumidor").cast("double") / 10,
    }
    is_holdout = F.col("contacto_id") % hold_out_every == 0
    return Examples.select(calls, "contacto_id", "es_conversion", is_holdout, features)
