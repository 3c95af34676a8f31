"""Clean layer: deduplicate calls, cast their columns and assign IDs.

Calls have no natural key, so deduplication compares raw strings: '1.1' and '1.10' are distinct.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.campaign.feeds import CONTACTS
from starwright.functions.recoding import flag, replace_code_with_label, split_sentinel
from starwright.functions.text import as_code, collation_key
from starwright.operators.dedup import (
    LOADED_AT,
    deduplicate_records,
    deduplicate_in_load_order,
)
from starwright.operators.ranking import add_row_numbers

# Feed codes for a missing value, a never-contacted client and a conversion, plus the display label
# that keeps missing values visible in reports.
UNKNOWN = "unknown"
NEVER_CONTACTED = 999
CONVERTED = "yes"
NO_INFORMATION = "Sin Información"

CALL_ORDER = (LOADED_AT, *CONTACTS.columns)


@cache
def contact_rules(collated: bool = False) -> Mapping[str, Column]:
    """Map each clean column name to the expression that derives it from staging.

    Code matching ignores case and trailing spaces, and also accents if `collated` is true.
    """
    normalize_code = collation_key if collated else as_code

    def recode_unknown(column: str) -> Column:
        if collated:
            return F.when(normalize_code(column) == UNKNOWN, NO_INFORMATION).otherwise(
                F.col(column)
            )
        return replace_code_with_label(F.col(column), UNKNOWN, NO_INFORMATION)

    pdays = CONTACTS.parse("pdays")
    is_new_client, days_since_last_contact = split_sentinel(pdays, NEVER_CONTACTED)
    return {
        "edad": CONTACTS.parse("age"),
        "trabajo": recode_unknown("job"),
        "estado_civil": recode_unknown("marital"),
        "nivel_educativo": recode_unknown("education"),
        "tiene_credito_default": recode_unknown("default_credito"),
        "tiene_hipoteca": recode_unknown("housing"),
        "tiene_prestamo_personal": recode_unknown("loan"),
        "tipo_contacto": F.col("contact"),
        "mes": F.col("month"),
        "dia_semana": F.col("day_of_week"),
        "duracion_segundos": CONTACTS.parse("duration"),
        "campana_actual_contactos": CONTACTS.parse("campaign"),
        "pdays_original": pdays,
        "es_cliente_nuevo": is_new_client,
        "dias_desde_ultimo_contacto": days_since_last_contact,
        "contactos_previos": CONTACTS.parse("previous"),
        "resultado_campana_anterior": F.col("poutcome"),
        "tasa_var_empleo": CONTACTS.parse("emp_var_rate"),
        "indice_precios_consumidor": CONTACTS.parse("cons_price_idx"),
        "indice_confianza_consumidor": CONTACTS.parse("cons_conf_idx"),
        "tasa_euribor_3m": CONTACTS.parse("euribor3m"),
        "numero_empleados": CONTACTS.parse("nr_employed"),
        "y_original": F.col("y"),
        "es_conversion": flag(normalize_code("y") == CONVERTED),
    }


def cast_and_clean_contacts(
    records: DataFrame, *leading_cols: Column, collated: bool = False
) -> DataFrame:
    """Apply the cleaning rules to staged records, placing `leading_cols` first in the output."""
    rules = contact_rules(collated)
    return records.select(
        *leading_cols, *(rule.alias(name) for name, rule in rules.items())
    )


def clean_contacts(
    staged: DataFrame, id_offset: int = 0, collated: bool = False
) -> DataFrame:
    """Deduplicate and cast calls, assigning IDs after `id_offset` by load time, then raw text."""
    deduplicated = deduplicate_in_load_order(staged.select(*CALL_ORDER), collated)
    return add_row_numbers(
        cast_and_clean_contacts(deduplicated, collated=collated),
        "contacto_id",
        id_offset,
    )


def clean_contacts_without_ids(staged: DataFrame, collated: bool = False) -> DataFrame:
    """Clean calls without sorting to assign IDs; `call_order` is an equivalent sort key."""
    deduplicated = deduplicate_records(staged, collated)
    return cast_and_clean_contacts(
        deduplicated, F.struct(*CALL_ORDER).alias("call_order"), collated=collated
    )


def call_dedup_key(collated: bool = False) -> Column:
    """Build a string key that two staged rows share if and only if they are duplicates.

    The hash is prefixed with two time-varying indicators so calls from the same week sort together.
    """
    key_cols = {
        name: collation_key(name) if collated else F.col(name)
        for name in CONTACTS.columns
    }
    sort_prefix = (
        F.left(key_cols[name], F.lit(7)) for name in ("nr_employed", "euribor3m")
    )
    return F.concat_ws(
        "|", *sort_prefix, F.sha2(F.to_json(F.array(*key_cols.values())), 256)
    )
