"""Campaign conversion metrics, updated incrementally from a stream of staged calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.campaign import cleaning, marts
from starwright.campaign.catalog import Campaign
from starwright.campaign.feeds import CONTACTS
from starwright.campaign.kpis import conversion_by
from starwright.functions.arithmetic import rounded_percent
from starwright.operators.frames import union_by_name
from starwright.sources.warehouse import Transaction
from starwright.streaming.runner import TriggerConfig, StreamingJob, read_staging_stream

CONVERSION_TABLE = "conversion_by_month_and_channel"
_GROUP_COLUMNS = ("numero_mes", "tipo_contacto")


def deduplicate_calls(staged: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each valid call once, in its first micro-batch.

    `dropDuplicates` would shuffle all duplicates of a call to one task. An aggregation combines
    them map-side, and a call is new if all its occurrences have the same batch timestamp. The state
    store holds a hash of the 21 string columns, a fraction of their size.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*CONTACTS.columns)), 256)).alias("digest")
    calls_df = marts.build_analysis_mart_from_contacts(
        cleaning.cast_and_clean_contacts(staged, digest), "digest"
    )
    return (
        calls_df.withColumn("seen", F.current_timestamp())
        .groupBy("digest", *_GROUP_COLUMNS, "es_conversion")
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
    )


def _update_conversion_totals(work: Transaction, new_calls: DataFrame) -> None:
    existing_dfs = [work.read(CONVERSION_TABLE)] if CONVERSION_TABLE in work else []
    total_calls = F.sum("total_contactos")
    total_conversions = F.sum("total_conversiones")
    totals_df = (
        union_by_name([*existing_dfs, conversion_by(new_calls, *_GROUP_COLUMNS)])
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            total_calls.alias("total_contactos"),
            total_conversions.alias("total_conversiones"),
            rounded_percent(total_conversions, total_calls)
            .cast("decimal(5,2)")
            .alias("tasa_conversion_pct"),
        )
    )
    work.replace(CONVERSION_TABLE, totals_df)


def stream_campaign_conversion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain conversion metrics by month and channel, counting each distinct call once."""
    warehouse = Campaign.open_warehouse(spark, target)
    calls_df = deduplicate_calls(read_staging_stream(spark, source, CONTACTS, pace))
    return StreamingJob(
        warehouse,
        CONVERSION_TABLE,
        calls_df,
        _update_conversion_totals,
        "update",
        state_per_record=True,
    ).run(pace)
