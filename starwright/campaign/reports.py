"""Report tables for the campaign charts, derived from the call-level mart."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.campaign.cleaning import NO_INFORMATION
from starwright.campaign.kpis import ATTEMPTS_COLUMN, CONFIDENCE, EURIBOR, TOTAL_COLUMNS
from starwright.campaign.marts import DURATION_BANDS, SEGMENT_COLUMNS
from starwright.functions.arithmetic import fraction

DURATION_BAND_COLUMN = "categoria_duracion_llamada"


def _conversion_ratio_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_contactos"),
        F.sum("es_conversion").alias("total_conversiones"),
        F.avg("es_conversion").alias("conversion_ratio"),
    ]


def conversion_ratio_by(calls: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the call count, conversion count and unrounded conversion ratio per group."""
    return calls.groupBy(*group_cols).agg(*_conversion_ratio_aggregates())


def conversion_by_each_dimension(calls: DataFrame, *dimension_cols: str) -> DataFrame:
    """Compute the conversion ratio grouped by each of the given string columns independently."""
    unpivoted = calls.unpivot(
        "es_conversion", list(dimension_cols), "dimension", "label"
    )
    return conversion_ratio_by(unpivoted, "dimension", "label")


def pivot_conversion_ratio(
    calls: DataFrame, group_col: str, pivot_col: str, value_aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot the conversion ratio by `group_col` and `pivot_col`; cells with no calls are null.

    `value_aliases` maps `pivot_col` values to output column names, so the schema is fixed.
    """
    ratios = [
        F.avg(F.when(F.col(pivot_col) == value, F.col("es_conversion"))).alias(name)
        for value, name in value_aliases.items()
    ]
    return calls.groupBy(group_col).agg(*ratios)


def effort_matrix(calls: DataFrame) -> DataFrame:
    """Pivot the conversion ratio by attempt count (rows) and duration band (columns)."""
    output_cols = ("under_1_min", "min_1_3", "min_3_5", "min_5_10", "min_10_plus")
    value_aliases = dict(zip(DURATION_BANDS.labels, output_cols, strict=True))
    return pivot_conversion_ratio(
        calls, ATTEMPTS_COLUMN, DURATION_BAND_COLUMN, value_aliases
    )


def loan_heatmap(calls: DataFrame) -> DataFrame:
    """Pivot the conversion ratio by mortgage status (rows) and personal loan status (columns)."""
    value_aliases = {"no": "loan_no", "yes": "loan_yes", NO_INFORMATION: "loan_unknown"}
    return pivot_conversion_ratio(
        calls, "tiene_hipoteca", "tiene_prestamo_personal", value_aliases
    )


def macro_trend(calls: DataFrame) -> DataFrame:
    """Compute monthly conversion metrics and call-weighted indicator means in calendar order."""
    mean_cols = {"mean_euribor": EURIBOR, "mean_confidence": CONFIDENCE}
    return (
        calls.groupBy("numero_mes", "nombre_mes")
        .agg(
            *_conversion_ratio_aggregates(),
            *(
                fraction(F.sum(col), F.count(col)).alias(name)
                for name, col in mean_cols.items()
            ),
        )
        .orderBy("numero_mes")
    )


def monthly_conversion(calls: DataFrame) -> DataFrame:
    """Compute monthly call counts and conversion metrics in calendar order."""
    return conversion_ratio_by(calls, "numero_mes", "nombre_mes").orderBy("numero_mes")


def profile_table(segments: DataFrame) -> DataFrame:
    """Return all segments regardless of call count, sorted by descending conversion rate."""
    return segments.select(*SEGMENT_COLUMNS, *TOTAL_COLUMNS).orderBy(
        F.desc("tasa_conversion_pct"), *SEGMENT_COLUMNS
    )
