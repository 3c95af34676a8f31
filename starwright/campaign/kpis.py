"""Campaign KPIs over the call-level mart. Rates are exact percentages, rounded once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.campaign.marts import SEGMENT_COLUMNS, conversion_aggregates
from starwright.functions.arithmetic import fraction, rounded_mean
from starwright.operators.ranking import assign_ntiles, aggregate_by_ntile

EURIBOR = "tasa_euribor_3m"
CONFIDENCE = "indice_confianza_consumidor"
ATTEMPTS_COLUMN = "campana_actual_contactos"
TOTAL_COLUMNS = ("total_contactos", "total_conversiones", "tasa_conversion_pct")

# Minimum sample size per segment; below this, conversion rates are too noisy to act on.
MIN_SEGMENT_CALLS = 30


def conversion_by(calls: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the call count, conversion count and conversion rate per group."""
    return calls.groupBy(*group_cols).agg(*conversion_aggregates())


def overall_conversion(calls: DataFrame) -> DataFrame:
    """Compute the overall conversion rate, the baseline for all breakdowns."""
    return conversion_by(calls).withColumnRenamed(
        TOTAL_COLUMNS[-1], "tasa_conversion_global_pct"
    )


def conversion_by_channel(calls: DataFrame) -> DataFrame:
    """Compute the conversion rate per contact channel, highest first."""
    return conversion_by(calls, "tipo_contacto").orderBy(
        F.desc(TOTAL_COLUMNS[-1]), "tipo_contacto"
    )


def conversion_by_ntile(
    calls: DataFrame, indicator: str, label: str, num_tiles: int = 4
) -> DataFrame:
    """Compute the conversion rate and value range for each n-tile of an indicator.

    Ties are broken by `call_order` and can span n-tiles. `label` is used in output column names.
    """
    ntile_col = f"cuartil_{label}"
    totals = aggregate_by_ntile(
        calls, indicator, "call_order", ntile_col, num_tiles, "es_conversion"
    )
    bounds = F.min(indicator).alias(f"{label}_min"), F.max(indicator).alias(
        f"{label}_max"
    )
    return (
        totals.groupBy(ntile_col)
        .agg(*bounds, *conversion_aggregates(F.sum("rows")))
        .orderBy(ntile_col)
    )


def euribor_quartiles(calls: DataFrame) -> DataFrame:
    """Compute the conversion rate by three-month Euribor quartile."""
    return conversion_by_ntile(calls, EURIBOR, "euribor")


def confidence_quartiles(calls: DataFrame) -> DataFrame:
    """Compute the conversion rate by consumer confidence quartile."""
    return conversion_by_ntile(calls, CONFIDENCE, "confianza")


def _conversion_desc_order() -> list[Column | str]:
    return [F.desc("tasa_conversion_pct"), *SEGMENT_COLUMNS]


def top_profiles(
    segments: DataFrame, top_n: int = 5, min_calls: int = MIN_SEGMENT_CALLS
) -> DataFrame:
    """Return the `top_n` segments by conversion rate that have at least `min_calls` calls."""
    eligible = segments.filter(F.col("total_contactos") >= min_calls)
    return (
        eligible.select(*SEGMENT_COLUMNS, *TOTAL_COLUMNS)
        .orderBy(*_conversion_desc_order())
        .limit(top_n)
    )


def duration_by_outcome(calls: DataFrame) -> DataFrame:
    """Compute the call count and mean call duration by conversion outcome."""
    return calls.groupBy("es_campana_exitosa").agg(
        F.count("*").alias("total_contactos"),
        rounded_mean("duracion_minutos")
        .cast("decimal(10,2)")
        .alias("duracion_media_minutos"),
        rounded_mean("duracion_segundos", places=0)
        .cast("bigint")
        .alias("duracion_media_segundos"),
    )


def top_profiles_by_euribor_quartile(
    calls: DataFrame, top_n: int = 5, min_calls: int = MIN_SEGMENT_CALLS
) -> DataFrame:
    """Return the top segments per Euribor quartile, with lift over its overall conversion rate."""
    quartile_col = "cuartil_euribor"
    binned_calls = assign_ntiles(
        calls,
        EURIBOR,
        "call_order",
        quartile_col,
        4,
        [*SEGMENT_COLUMNS, "es_conversion"],
    )
    baseline_rates = binned_calls.groupBy(quartile_col).agg(
        F.avg("es_conversion").alias("level_ratio")
    )
    rank = F.row_number().over(
        Window.partitionBy(quartile_col).orderBy(*_conversion_desc_order())
    )
    top_segments = (
        conversion_by(binned_calls, quartile_col, *SEGMENT_COLUMNS)
        .filter(F.col("total_contactos") >= min_calls)
        .withColumn("profile_rank", rank)
        .filter(F.col("profile_rank") <= top_n)
    )
    lift = fraction(fraction("total_conversiones", "total_contactos"), "level_ratio")
    return top_segments.join(F.broadcast(baseline_rates), quartile_col).select(
        quartile_col,
        "profile_rank",
        *SEGMENT_COLUMNS,
        *TOTAL_COLUMNS,
        lift.alias("lift"),
    )


def conversion_by_attempt_limit(calls: DataFrame) -> DataFrame:
    """Compute each channel's cumulative share of conversions and attempts by attempt count.

    Each window partition has one row per attempt count, which cleaning limits to 65,535.
    """
    channel_window = Window.partitionBy("tipo_contacto")

    def cumulative_share(amount: Column) -> Column:
        return fraction(
            F.sum(amount).over(channel_window.orderBy(ATTEMPTS_COLUMN)),
            F.sum(amount).over(channel_window),
        )

    calls_with_attempts = calls.filter(F.col(ATTEMPTS_COLUMN).isNotNull())
    return conversion_by(
        calls_with_attempts, "tipo_contacto", ATTEMPTS_COLUMN
    ).withColumns(
        {
            "conversions_share": cumulative_share(F.col("total_conversiones")),
            "attempts_share": cumulative_share(
                F.col("total_contactos") * F.col(ATTEMPTS_COLUMN)
            ),
        }
    )
