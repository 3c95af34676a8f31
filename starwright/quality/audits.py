"""Audits that run each cleaning step in isolation against the staging tables.

Use these to trace an unexpected metric to a cleaning step. Each returns either the rows that pass
the step, or every distinct staged value alongside its cleaned value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.campaign.catalog import Campaign
from starwright.campaign.cleaning import CALL_ORDER, contact_rules
from starwright.campaign.marts import DURATION_BANDS
from starwright.campaign.star import AGE_BANDS
from starwright.operators import dedup
from starwright.operators.frames import union_by_name
from starwright.operators.ranking import add_row_numbers
from starwright.sales.catalog import Sales
from starwright.sales.cleaning import order_item_rules, order_rules
from starwright.sales.feeds import ORDER_ITEMS, ORDERS


def value_audit(
    staged: DataFrame,
    rules: Mapping[str, Column],
    columns: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Count rows by column name, staged value and cleaned value.

    `columns` lists clean columns, or maps them to staged columns where the names differ.
    """
    column_mapping = (
        columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    )
    audit_structs = [
        F.struct(
            F.lit(clean_name).alias("column_name"),
            F.col(staged_name).alias("staged_value"),
            rules[clean_name].cast("string").alias("clean_value"),
        )
        for clean_name, staged_name in column_mapping.items()
    ]
    values_df = staged.select(F.inline(F.array(*audit_structs)))
    return values_df.groupBy(*values_df.columns).agg(F.count("*").alias("row_count"))


def _audit_orders(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return value_audit(Sales(spark, source).stg_orders, order_rules(), columns)


def _audit_order_items(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return value_audit(
        Sales(spark, source).stg_order_items, order_item_rules(), columns
    )


def _audit_contacts(spark: SparkSession, source: str, **columns: str) -> DataFrame:
    return value_audit(Campaign(spark, source).stg_contacts, contact_rules(), columns)


def clean_require_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return staged order items with a non-blank `order_item_id` and `order_id`."""
    return dedup.drop_blank_keys(
        Sales(spark, source).stg_order_items, "order_item_id", "order_id"
    )


def clean_dedup_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest raw record for each staged order."""
    return dedup.deduplicate_latest(Sales(spark, source).stg_orders, ORDERS.key)


def clean_dedup_exact(spark: SparkSession, source: str) -> DataFrame:
    """Drop exact duplicates from the staged contacts, keeping the latest load timestamp."""
    return dedup.deduplicate_records(Campaign(spark, source).stg_contacts)


def clean_assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw contact with the surrogate key that a full build assigns it."""
    return add_row_numbers(
        clean_dedup_exact(spark, source).orderBy(*CALL_ORDER), "contacto_id"
    )


def clean_require_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest raw order records that have a valid order date."""
    return clean_dedup_latest(spark, source).filter(
        ORDERS.parse("order_date").isNotNull()
    )


def clean_positive_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest raw order item records whose quantity is a positive integer."""
    latest_df = dedup.deduplicate_latest(
        Sales(spark, source).stg_order_items, ORDER_ITEMS.key
    )
    return latest_df.filter(ORDER_ITEMS.parse("quantity").isNotNull())


def clean_normalize_text(spark: SparkSession, source: str) -> DataFrame:
    """Audit trimming and case normalisation of ids, countries, statuses and product names."""
    orders_audit_df = _audit_orders(spark, source, "customer_id", "country", "status")
    return union_by_name(
        [
            orders_audit_df,
            _audit_order_items(spark, source, "product_id", "product_name"),
        ]
    )


def clean_sentence_case(spark: SparkSession, source: str) -> DataFrame:
    """Audit capitalisation of names and cities."""
    return _audit_orders(spark, source, "first_name", "last_name", "city")


def clean_impute_email(spark: SparkSession, source: str) -> DataFrame:
    """Audit lower-casing of email addresses and imputation of blank ones."""
    return _audit_orders(spark, source, "email")


def clean_default_labels(spark: SparkSession, source: str) -> DataFrame:
    """Audit the default labels applied to segments, statuses and categories."""
    orders_audit_df = _audit_orders(spark, source, "segment", "status")
    return union_by_name(
        [orders_audit_df, _audit_order_items(spark, source, "category")]
    )


def clean_parse_date(spark: SparkSession, source: str) -> DataFrame:
    """Audit parsing of signup and order dates."""
    return _audit_orders(spark, source, "signup_date", "order_date")


def clean_parse_percent(spark: SparkSession, source: str) -> DataFrame:
    """Audit parsing of discount percentages."""
    return _audit_orders(spark, source, "discount_pct")


def clean_cast_or_zero(spark: SparkSession, source: str) -> DataFrame:
    """Audit casting of prices (0 if invalid) and quantities (row dropped if invalid)."""
    return _audit_order_items(spark, source, "quantity", "unit_price")


def clean_recode_unknown(spark: SparkSession, source: str) -> DataFrame:
    """Audit recoding of client attributes as unknown."""
    return _audit_contacts(
        spark,
        source,
        trabajo="job",
        estado_civil="marital",
        nivel_educativo="education",
        tiene_credito_default="default_credito",
        tiene_hipoteca="housing",
        tiene_prestamo_personal="loan",
    )


def clean_split_sentinel(spark: SparkSession, source: str) -> DataFrame:
    """Audit the split of `pdays` into a new-client flag and the days since the last contact."""
    return _audit_contacts(
        spark, source, es_cliente_nuevo="pdays", dias_desde_ultimo_contacto="pdays"
    )


def clean_binary_target(spark: SparkSession, source: str) -> DataFrame:
    """Audit the mapping of staged outcomes to the conversion flag."""
    return _audit_contacts(spark, source, es_conversion="y")


def clean_cast_rename(spark: SparkSession, source: str) -> DataFrame:
    """Audit casting of the ten numeric contact columns."""
    return _audit_contacts(
        spark,
        source,
        edad="age",
        duracion_segundos="duration",
        campana_actual_contactos="campaign",
        pdays_original="pdays",
        contactos_previos="previous",
        tasa_var_empleo="emp_var_rate",
        indice_precios_consumidor="cons_price_idx",
        indice_confianza_consumidor="cons_conf_idx",
        tasa_euribor_3m="euribor3m",
        numero_empleados="nr_employed",
    )


def band_values(spark: SparkSession, source: str) -> DataFrame:
    """Audit binning of staged ages and call durations into bands."""
    cleaning_rules = contact_rules()
    band_rules = {
        "grupo_etario": AGE_BANDS.label(cleaning_rules["edad"]),
        "categoria_duracion_llamada": DURATION_BANDS.label(
            cleaning_rules["duracion_segundos"]
        ),
    }
    columns = {"grupo_etario": "age", "categoria_duracion_llamada": "duration"}
    return value_audit(Campaign(spark, source).stg_contacts, band_rules, columns)
