"""Data quality checks for values imputed or recoded during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.campaign.cleaning import NO_INFORMATION
from starwright.operators.frames import cross_join_aggregates
from starwright.sales.cleaning import has_imputed_email


def count_imputed_emails(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count total rows and imputed email addresses for clean orders and customers."""
    total = F.count("*")
    imputed = F.count_if(has_imputed_email())
    return cross_join_aggregates(
        [
            orders.agg(
                total.alias("total_clean_orders"), imputed.alias("emails_imputados")
            ),
            customers.agg(
                total.alias("total_customers"), imputed.alias("customers_imputed")
            ),
        ]
    )


def count_unknown_jobs(contacts: DataFrame) -> DataFrame:
    """Count contacts with an unknown job. The result is empty if there are none."""
    unknown_jobs = contacts.filter(F.col("trabajo") == NO_INFORMATION)
    return unknown_jobs.groupBy("trabajo").agg(F.count("*").alias("row_count"))


def sentinel_ranges(contacts: DataFrame) -> DataFrame:
    """Return the raw `pdays` range per new-client flag. The sentinel should map to flag 1."""
    return contacts.groupBy("es_cliente_nuevo").agg(
        F.count("*").alias("row_count"),
        F.min("pdays_original").alias("pdays_min"),
        F.max("pdays_original").alias("pdays_max"),
    )


def target_mapping(contacts: DataFrame) -> DataFrame:
    """Count contacts by raw target value and the conversion flag it maps to."""
    return contacts.groupBy("y_original", "es_conversion").agg(
        F.count("*").alias("row_count")
    )


def contact_recodes(contacts: DataFrame) -> DataFrame:
    """Report the unknown job, sentinel and target mapping checks in a single pass."""
    null_col = F.lit(None)
    checks = [
        (
            F.when(F.col("trabajo") == NO_INFORMATION, "unknown_job"),
            "trabajo",
            null_col,
            null_col,
        ),
        (F.lit("never_contacted"), null_col, "es_cliente_nuevo", "pdays_original"),
        (F.lit("target"), "y_original", "es_conversion", null_col),
    ]
    schema = "struct<check_name: string, label: string, flag: int, pdays: int>"
    exploded = contacts.select(
        F.inline(F.array(*(F.struct(*c).cast(schema) for c in checks)))
    )
    return (
        exploded.filter(F.col("check_name").isNotNull())
        .groupBy("check_name", "label", "flag")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pdays").alias("pdays_min"),
            F.max("pdays").alias("pdays_max"),
        )
    )
