"""Campaign star schema: a call-grain fact table, three junk dimensions and a month dimension."""

from collections.abc import Mapping
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import MONTH_CODES, month_name, month_number
from starwright.functions.recoding import Bands
from starwright.functions.text import as_code, collation_key
from starwright.operators.constraints import TableKeys
from starwright.operators.dimensions import JunkDimension

# Age bands and month names used in reports.
AGE_BANDS = Bands({30: "18-29", 40: "30-39", 50: "40-49", 60: "50-59"}, otherwise="60+")
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

PROFILE_ATTRIBUTES = (
    "edad",
    "trabajo",
    "estado_civil",
    "nivel_educativo",
    "tiene_credito_default",
    "tiene_hipoteca",
    "tiene_prestamo_personal",
)
CAMPAIGN_ATTRIBUTES = (
    "tipo_contacto",
    "mes",
    "dia_semana",
    "resultado_campana_anterior",
)
INDICATORS = (
    "tasa_var_empleo",
    "indice_precios_consumidor",
    "indice_confianza_consumidor",
    "tasa_euribor_3m",
    "numero_empleados",
)
MEASURES = (
    "duracion_segundos",
    "duracion_minutos",
    "campana_actual_contactos",
    "contactos_previos",
    "es_cliente_nuevo",
    "dias_ultimo_contacto",
    "es_conversion",
)


def age_band() -> Column:
    """Return the age band label for the `edad` column."""
    return AGE_BANDS.label(F.col("edad"))


def _add_age_band(profiles: DataFrame) -> DataFrame:
    band = age_band().alias("grupo_etario")
    return profiles.select("cliente_id", "edad", band, *PROFILE_ATTRIBUTES[1:])


# Calls have no client identifier, so each client row is a profile shared by many people.
DIMENSIONS = {
    "dim_client_profile": JunkDimension(
        "cliente_id", PROFILE_ATTRIBUTES, enrich=_add_age_band
    ),
    "dim_campaign": JunkDimension(
        "campana_id", CAMPAIGN_ATTRIBUTES, sort_first=("mes", "dia_semana")
    ),
    "dim_economic_context": JunkDimension(
        "contexto_id", INDICATORS, sort_first=("tasa_var_empleo", "tasa_euribor_3m")
    ),
}

KEYS = {
    "clean_contacts": TableKeys("contacto_id"),
    **{name: TableKeys(dimension.key) for name, dimension in DIMENSIONS.items()},
    "dim_month": TableKeys("fecha_id"),
    "fact_contacts": TableKeys(
        "contacto_id",
        {dimension.key: name for name, dimension in DIMENSIONS.items()}
        | {"fecha_id": "dim_month"},
    ),
}


def dimension(name: str, collated: bool = False) -> JunkDimension:
    """Return the named entry of `DIMENSIONS` with the given collation setting."""
    return replace(DIMENSIONS[name], collated=collated)


def dimension_columns(name: str) -> set[str]:
    """Return the columns that the call-level mart selects from the named dimension."""
    attributes = set(DIMENSIONS[name].attributes)
    return attributes | {"grupo_etario"} if "edad" in attributes else attributes


def call_month(collated: bool = False) -> Column:
    """Return the month number of a cleaned call, or null if its month code is unknown."""
    return month_number(collation_key("mes") if collated else as_code("mes"))


def month_attributes(month: Column) -> dict[str, Column]:
    """Return the name, number and quarter columns for a month number (1-12)."""
    return {
        "nombre_mes": month_name(month, SPANISH_MONTHS),
        "numero_mes": month,
        "trimestre": F.concat(F.lit("Q"), F.ceil(month / 3).cast("string")),
    }


def derived_measures() -> dict[str, Column]:
    """Return the fact measures that are computed or renamed from cleaned call columns."""
    # Hundredths of a minute, rounded half up. Integer division is far cheaper than decimal.
    hundredths = F.expr("(duracion_segundos * 100 + 30) div 60").cast("decimal(10,0)")
    return {
        "duracion_minutos": (hundredths * Decimal("0.01")).cast("decimal(10,2)"),
        "dias_ultimo_contacto": F.col("dias_desde_ultimo_contacto"),
    }


def fact_rejection_reason() -> Column:
    """Return the reason a cleaned call is rejected from the fact table, or null if it is valid."""
    required_columns = {
        "null_profile": PROFILE_ATTRIBUTES,
        "null_campaign": CAMPAIGN_ATTRIBUTES,
        "null_context": INDICATORS,
    }
    null_checks = [
        F.when(F.expr(" or ".join(f"{column} is null" for column in columns)), reason)
        for reason, columns in required_columns.items()
    ]
    return F.coalesce(*null_checks, F.when(call_month().isNull(), "unknown_month"))


def dim_month(spark: SparkSession) -> DataFrame:
    """Build the 12-row month dimension. Calls have no year or day to support a finer grain."""
    month = F.col("fecha_id")
    months = spark.range(1, 13, numPartitions=1).select(
        F.col("id").cast("int").alias("fecha_id")
    )
    return months.withColumns(
        {"mes": month_name(month, MONTH_CODES), **month_attributes(month)}
    )


def fact_contacts(
    contacts: DataFrame, dimensions: Mapping[str, DataFrame], collated: bool = False
) -> DataFrame:
    """Build the fact table: one row per call, with four foreign keys and the measures.

    Calls with a `fact_rejection_reason` are dropped. The profile dimension is the largest and the
    most likely to need a shuffle, so it is joined last, after surrogate keys have replaced the
    other dimensions' attributes.
    """
    calls = contacts.withColumn("fecha_id", call_month(collated))
    calls = calls.filter(F.col("fecha_id").isNotNull())
    for name in ("dim_campaign", "dim_economic_context", "dim_client_profile"):
        calls = dimension(name, collated).look_up(calls, dimensions[name])
    calls = calls.withColumns(derived_measures())
    return calls.select("contacto_id", *KEYS["fact_contacts"].foreign, *MEASURES)
