"""The five campaign dashboard measures. Ratios are unrounded, and 0 when there are no calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.arithmetic import fraction
from starwright.functions.text import as_code
from starwright.operators.measures import MeasureSet

PREVIOUS_OUTCOME_COLUMN = "resultado_campana_anterior"
SLICER_COLUMNS = (
    "numero_mes",
    PREVIOUS_OUTCOME_COLUMN,
    "tipo_contacto",
    "estado_civil",
)


def _aggregate_calls(calls: DataFrame, by: Sequence[str]) -> DataFrame:
    is_conversion = F.col("es_conversion") == 1
    has_prior_success = as_code(PREVIOUS_OUTCOME_COLUMN) == "success"
    return calls.groupBy(*by).agg(
        F.count("*").alias("calls"),
        F.count_if(is_conversion).alias("conversions"),
        F.count("duracion_minutos").alias("timed_calls"),
        F.sum("duracion_minutos").alias("minutes"),
        F.count_if(has_prior_success).alias("prior_calls"),
        F.count_if(has_prior_success & is_conversion).alias("prior_conversions"),
    )


def _ratio_or_zero(numerator: str, denominator: str) -> Column:
    return F.coalesce(fraction(numerator, denominator), F.lit(0.0))


CAMPAIGN_MEASURES = MeasureSet(
    summarise=_aggregate_calls,
    formulas={
        "total_contactos": lambda: F.coalesce("calls", F.lit(0)),
        "total_conversiones": lambda: F.coalesce("conversions", F.lit(0)),
        "conversion_ratio": lambda: _ratio_or_zero("conversions", "calls"),
        "mean_minutes": lambda: fraction("minutes", "timed_calls"),
        "prior_success_ratio": lambda: _ratio_or_zero(
            "prior_conversions", "prior_calls"
        ),
    },
    # `prior_success_ratio` is a benchmark, so it ignores the previous-outcome slicer.
    pinned_slicer=PREVIOUS_OUTCOME_COLUMN,
    pinned_totals=("prior_calls", "prior_conversions"),
)


def build_measures_cube(calls: DataFrame) -> DataFrame:
    """Compute all measures for every combination of single-value or unset slicers.

    `open_slicers` is a bitmask of unset slicers, with the first slicer as the most significant bit.
    Calls are pre-aggregated at the finest grain so that the cube only expands aggregated rows.
    """
    base_totals = _aggregate_calls(calls, SLICER_COLUMNS)
    sum_exprs = [
        F.sum(name).alias(name) for name in base_totals.drop(*SLICER_COLUMNS).columns
    ]
    cube = base_totals.cube(*SLICER_COLUMNS).agg(
        F.grouping_id().cast("int").alias("open_slicers"), *sum_exprs
    )
    unpinned_slicers = [
        name for name in SLICER_COLUMNS if name != PREVIOUS_OUTCOME_COLUMN
    ]
    all_outcomes_window = Window.partitionBy("open_slicers", *unpinned_slicers)
    pinned_totals = {
        name: F.sum(name).over(all_outcomes_window)
        for name in CAMPAIGN_MEASURES.pinned_totals
    }
    return cube.withColumns(pinned_totals).select(
        "open_slicers", *SLICER_COLUMNS, *CAMPAIGN_MEASURES.columns()
    )
