"""Read-only campaign queries over a source directory containing staged calls or a warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.campaign import conversion_models, estimates, kpis, reports
from starwright.campaign.catalog import Campaign
from starwright.campaign.marts import SEGMENT_COLUMNS
from starwright.campaign.measures import (
    CAMPAIGN_MEASURES,
    PREVIOUS_OUTCOME_COLUMN,
    SLICER_COLUMNS,
    build_measures_cube,
)
from starwright.campaign.star import INDICATORS, PROFILE_ATTRIBUTES
from starwright.operators.measures import (
    Selection,
    Slicers,
    matches_slicers,
    selected_columns,
)

# Saved dashboard selections. The last one shows the card values when no rows match.
SAVED_SELECTIONS = {
    "spring": Selection(
        {"mes": ["mar", "apr", "may"], "estado_civil": ["married", "single"]},
        by="trabajo",
    ),
    "failed_before": Selection(
        {PREVIOUS_OUTCOME_COLUMN: ["failure"], "tipo_contacto": ["mobile"]},
        by="grupo_etario",
    ),
    "nothing": Selection({"mes": ["none"]}),
}


def _load_sliced_calls(
    spark: SparkSession, source: str, *columns: str, slicers: Slicers | None = None
) -> DataFrame:
    """Load the call-level mart with the dimensions needed for `columns`, filtered by `slicers`."""
    slicers = slicers or {}
    return (
        Campaign(spark, source)
        .calls_with(*columns, *slicers)
        .filter(matches_slicers(slicers))
    )


def _evaluate_measures(
    spark: SparkSession,
    source: str,
    names: Sequence[str],
    by: Sequence[str],
    slicers: Slicers | None,
) -> DataFrame:
    calls = _load_sliced_calls(
        spark, source, PREVIOUS_OUTCOME_COLUMN, *by, *(slicers or {})
    )
    return CAMPAIGN_MEASURES.evaluate(calls, names, by, slicers)


def _make_kpi_query(
    kpi_fn: Callable[..., DataFrame], *columns: str
) -> Callable[[Campaign], DataFrame]:
    return lambda campaign: kpi_fn(campaign.calls_with(*columns))


# KPI queries over a campaign catalog, keyed by export name.
KPIS = {
    "overall_conversion": _make_kpi_query(kpis.overall_conversion),
    "conversion_by_channel": _make_kpi_query(
        kpis.conversion_by_channel, "tipo_contacto"
    ),
    "euribor_quartiles": _make_kpi_query(kpis.euribor_quartiles, kpis.EURIBOR),
    "confidence_quartiles": _make_kpi_query(kpis.confidence_quartiles, kpis.CONFIDENCE),
    "top_profiles": lambda campaign: kpis.top_profiles(campaign.vw_profile_kpis),
    "duration_by_outcome": _make_kpi_query(kpis.duration_by_outcome),
}


def dim_client_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct client profiles with their surrogate keys and age bands."""
    return Campaign(spark, source).dimension("dim_client_profile")


def dim_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct (channel, month, weekday, previous outcome) rows with surrogate keys."""
    return Campaign(spark, source).dimension("dim_campaign")


def dim_economic_context(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct combinations of the five economic indicators with surrogate keys."""
    return Campaign(spark, source).dimension("dim_economic_context")


def fact_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Return the fact table: one row per call with its four dimension keys and its measures."""
    return Campaign(spark, source).fact_contacts


def vw_campaign_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return the call-level mart with all attributes, the outcome and the duration band."""
    return Campaign(spark, source).vw_campaign_analysis


def vw_profile_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the segment mart: conversion, call duration and attempts per client segment."""
    return Campaign(spark, source).vw_profile_kpis


def kpi_conversion_global(spark: SparkSession, source: str) -> DataFrame:
    """Return the campaign's overall conversion rate."""
    return KPIS["overall_conversion"](Campaign(spark, source))


def kpi_conversion_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversion rate per contact channel, highest first."""
    return KPIS["conversion_by_channel"](Campaign(spark, source))


def kpi_conversion_by_previous_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversion rate by previous campaign outcome."""
    return kpis.conversion_by(
        _load_sliced_calls(spark, source, PREVIOUS_OUTCOME_COLUMN),
        PREVIOUS_OUTCOME_COLUMN,
    )


def kpi_conversion_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversion rate by day of week."""
    return kpis.conversion_by(
        _load_sliced_calls(spark, source, "dia_semana"), "dia_semana"
    )


def kpi_euribor_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversion rate by Euribor quartile, lowest quartile first."""
    return KPIS["euribor_quartiles"](Campaign(spark, source))


def kpi_confidence_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversion rate by consumer confidence quartile, lowest quartile first."""
    return KPIS["confidence_quartiles"](Campaign(spark, source))


def kpi_top_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five client segments by conversion rate that have at least 30 calls."""
    return KPIS["top_profiles"](Campaign(spark, source))


def kpi_duration_by_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean call duration by conversion outcome."""
    return KPIS["duration_by_outcome"](Campaign(spark, source))


def top_profiles_by_euribor_quartile(spark: SparkSession, source: str) -> DataFrame:
    """Return the top segments by conversion rate in each Euribor quartile, with their lift."""
    return kpis.top_profiles_by_euribor_quartile(
        _load_sliced_calls(spark, source, kpis.EURIBOR, *SEGMENT_COLUMNS)
    )


def conversion_by_attempt_limit(spark: SparkSession, source: str) -> DataFrame:
    """Return each channel's cumulative share of conversions and attempts by attempt count."""
    return kpis.conversion_by_attempt_limit(
        _load_sliced_calls(spark, source, "tipo_contacto")
    )


def measure_contacts(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("trimestre", "tipo_contacto"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Count calls matching `slicers` per group (default: quarter and channel)."""
    return _evaluate_measures(spark, source, ["total_contactos"], by, slicers)


def measure_conversions(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("grupo_etario", "estado_civil"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Count conversions matching `slicers` per group (default: age band and marital status)."""
    return _evaluate_measures(spark, source, ["total_conversiones"], by, slicers)


def measure_conversion_ratio(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("es_cliente_nuevo", "contactos_previos"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the conversion ratio for `slicers` per group (default: contact history)."""
    return _evaluate_measures(spark, source, ["conversion_ratio"], by, slicers)


def measure_mean_duration(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("trabajo",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the mean call duration in minutes for `slicers` per group (default: job)."""
    return _evaluate_measures(spark, source, ["mean_minutes"], by, slicers)


def measure_prior_success_ratio(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("numero_mes",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the conversion ratio after prior success for `slicers` per group (default: month)."""
    return _evaluate_measures(spark, source, ["prior_success_ratio"], by, slicers)


def slice_campaign(
    spark: SparkSession,
    source: str,
    selections: Mapping[str, Selection] | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the campaign measures for multiple slicer and grouping selections in one pass."""
    selections = selections or SAVED_SELECTIONS
    calls = _load_sliced_calls(
        spark, source, PREVIOUS_OUTCOME_COLUMN, *selected_columns(selections)
    )
    return CAMPAIGN_MEASURES.evaluate_selections(calls, selections, measures)


def campaign_measures_cube(spark: SparkSession, source: str) -> DataFrame:
    """Precompute the campaign measures for every single-value combination of the four slicers."""
    return build_measures_cube(_load_sliced_calls(spark, source, *SLICER_COLUMNS))


def report_campaign_cards(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the overview cards: calls, conversions, rate, mean duration and prior-success rate."""
    return _evaluate_measures(spark, source, (), (), slicers)


def report_monthly_conversion(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return monthly call counts and conversion metrics in calendar order."""
    return reports.monthly_conversion(
        _load_sliced_calls(spark, source, slicers=slicers)
    )


def report_macro_trend(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return monthly conversion metrics with mean Euribor and consumer confidence."""
    return reports.macro_trend(
        _load_sliced_calls(spark, source, *INDICATORS, slicers=slicers)
    )


def report_conversion_by_job_education(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the conversion ratio by job and, separately, by education level."""
    dimension_cols = "trabajo", "nivel_educativo"
    return reports.conversion_by_each_dimension(
        _load_sliced_calls(spark, source, *dimension_cols, slicers=slicers),
        *dimension_cols
    )


def report_effort_scatter(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the conversion ratio by attempt count and duration band."""
    calls = _load_sliced_calls(spark, source, slicers=slicers)
    return reports.conversion_ratio_by(
        calls, kpis.ATTEMPTS_COLUMN, reports.DURATION_BAND_COLUMN
    )


def report_effort_matrix(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Pivot the conversion ratio by attempt count (rows) and duration band (columns)."""
    return reports.effort_matrix(_load_sliced_calls(spark, source, slicers=slicers))


def report_weekday_channel(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the conversion ratio by day of week and channel."""
    calls = _load_sliced_calls(
        spark, source, "dia_semana", "tipo_contacto", slicers=slicers
    )
    return reports.conversion_ratio_by(calls, "dia_semana", "tipo_contacto")


def report_loan_heatmap(
    spark: SparkSession, source: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the conversion ratio by mortgage and personal loan status."""
    return reports.loan_heatmap(
        _load_sliced_calls(spark, source, *PROFILE_ATTRIBUTES, slicers=slicers)
    )


def report_profile_table(spark: SparkSession, source: str) -> DataFrame:
    """Return all client segments, sorted by descending conversion rate."""
    return reports.profile_table(Campaign(spark, source).vw_profile_kpis)


def approx_indicator_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quartiles of the five indicators, with cumulative call and conversion counts."""
    return estimates.estimate_indicator_quartiles(
        _load_sliced_calls(spark, source, *INDICATORS)
    )


def conversion_driver_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return conversion odds ratios for duration, attempts, history, age and economic factors."""
    return conversion_models.fit_driver_odds_ratios(
        _load_sliced_calls(spark, source, *conversion_models.DRIVER_FEATURES)
    )
