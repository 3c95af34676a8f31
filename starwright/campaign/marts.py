"""The two campaign data marts: denormalized calls and KPIs per client segment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.campaign import star
from starwright.functions.arithmetic import rounded_mean, rounded_percent
from starwright.functions.recoding import Bands
from starwright.operators.joins import skew_join

# Report labels for call duration (thresholds in seconds) and call outcome.
DURATION_BANDS = Bands(
    {60: "< 1 min", 180: "1-3 min", 300: "3-5 min", 600: "5-10 min"},
    otherwise="10+ min",
)
CONVERSION = "Conversión"
NO_CONVERSION = "Sin conversión"

SEGMENT_COLUMNS = ("trabajo", "nivel_educativo", "grupo_etario", "estado_civil")


def _select_mart_columns(calls: DataFrame, id_col: str) -> DataFrame:
    """Select the mart columns. `fecha_id` is required; dimension attributes are optional."""
    month_cols = star.month_attributes(F.col("fecha_id"))
    outcome = F.when(F.col("es_conversion") == 1, CONVERSION).otherwise(NO_CONVERSION)
    attribute_cols = (
        "edad",
        "grupo_etario",
        *star.PROFILE_ATTRIBUTES[1:],
        *star.CAMPAIGN_ATTRIBUTES,
    )
    has_column = set(calls.columns).__contains__
    return calls.select(
        id_col,
        *filter(has_column, attribute_cols),
        *(expr.alias(name) for name, expr in month_cols.items()),
        *filter(has_column, star.INDICATORS),
        *star.MEASURES,
        outcome.alias("es_campana_exitosa"),
        DURATION_BANDS.label(F.col("duracion_segundos")).alias(
            "categoria_duracion_llamada"
        ),
    )


def build_analysis_mart_from_star(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the call-level mart by left-joining the stored fact table to `dimensions`."""
    for name, dimension in dimensions.items():
        fact = skew_join(fact, dimension, [star.DIMENSIONS[name].key], "left")
    return _select_mart_columns(fact, "contacto_id")


def build_analysis_mart_from_contacts(
    contacts: DataFrame, id_col: str = "contacto_id"
) -> DataFrame:
    """Build the call-level mart without joins, since cleaned calls already have every attribute."""
    derived_cols = {"grupo_etario": star.age_band(), "fecha_id": star.call_month()}
    valid_calls = contacts.filter(star.fact_rejection_reason().isNull())
    return _select_mart_columns(
        valid_calls.withColumns(derived_cols | star.derived_measures()), id_col
    )


def conversion_aggregates(call_count: Column | None = None) -> list[Column]:
    """Return aggregates for `call_count` (default: row count), conversions and the exact rate."""
    call_count = F.count("*") if call_count is None else call_count
    conversion_count = F.sum("es_conversion")
    return [
        call_count.alias("total_contactos"),
        conversion_count.alias("total_conversiones"),
        rounded_percent(conversion_count, call_count)
        .cast("decimal(5,2)")
        .alias("tasa_conversion_pct"),
    ]


def build_profile_kpis(calls: DataFrame) -> DataFrame:
    """Compute conversion metrics, mean call duration and mean attempt count per client segment."""
    mean_cols = {
        "duracion_media_minutos": "duracion_minutos",
        "promedio_contactos_por_cliente": "campana_actual_contactos",
    }
    return calls.groupBy(*SEGMENT_COLUMNS).agg(
        *conversion_aggregates(),
        *(
            rounded_mean(col).cast("decimal(10,2)").alias(name)
            for name, col in mean_cols.items()
        ),
    )
