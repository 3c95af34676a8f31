"""Staging table checks: key conflicts, column constraints and row count reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.text import is_blank, default_if_blank
from starwright.operators.dedup import (
    LOADED_AT,
    count_exact_duplicates,
    deduplicate_records,
    drop_blank_keys,
    text_columns,
)
from starwright.operators.frames import row_counts
from starwright.sources.feeds import Feed, Field


def preview(staged: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows, numbered and sorted deterministically by load time and text columns."""
    sort_cols = [LOADED_AT, *text_columns(staged)]
    first_rows = staged.orderBy(*sort_cols).limit(num_rows)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def find_key_conflicts(staged: DataFrame, key: str) -> DataFrame:
    """Find missing or duplicate keys and report whether load time resolves the duplicates.

    `versions` counts a key's distinct records and `latest_versions` counts those in its latest
    load. If the latter exceeds 1, deduplication depends on the tie-breaker. A version is in the
    latest load if and only if its maximum load time equals the key's, so nested aggregations
    suffice and a key's rows never have to be shuffled to a single task.
    """
    keyed = staged.withColumn("key_value", default_if_blank(key, None)).drop(key)
    load_stats = (
        count_exact_duplicates(keyed)
        .groupBy("key_value", LOADED_AT)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
    )
    is_missing = F.col("key_value").isNull()
    key_stats = load_stats.groupBy("key_value").agg(
        F.when(is_missing, "missing").otherwise("duplicate").alias("violation"),
        F.sum("row_count").alias("row_count"),
        F.sum("versions").alias("versions"),
        F.max_by("versions", LOADED_AT).alias("latest_versions"),
    )
    return key_stats.filter(is_missing | (F.col("row_count") > 1))


def _build_violation_aggs(field: Field) -> dict[str, Column]:
    """Map each of a field's validation rules to an aggregate that counts its violations."""
    raw_col = F.col(field.name)
    aggs = {"too_long": F.count_if(F.length(raw_col) > field.width)}
    if field.required:
        aggs["required"] = F.count_if(is_blank(raw_col))
    if field.format:
        well_formed_count = F.count_if(field.format.well_formed(raw_col))
        aggs["malformed"] = F.count_if(~is_blank(raw_col)) - well_formed_count
        if field.format.has_range:
            aggs["out_of_range"] = well_formed_count - F.count(
                field.format.parse(raw_col)
            )
    return aggs


def count_column_violations(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count violations per column and validation rule in a single scan."""
    violation_structs = [
        F.struct(F.lit(field.name), F.lit(rule), count)
        for field in feed.fields
        for rule, count in _build_violation_aggs(field).items()
    ]
    counts = staged.agg(F.array(*violation_structs).alias("findings"))
    return counts.select(F.inline("findings")).toDF("column_name", "rule", "violations")


def reconcile_row_counts(staged: DataFrame, clean: DataFrame, feed: Feed) -> DataFrame:
    """Return one row reconciling staged rows to blank-key, superseded, invalid and clean counts."""
    keyed = drop_blank_keys(staged, feed.key) if feed.key else staged
    deduped = (
        keyed.select(feed.key).distinct() if feed.key else deduplicate_records(staged)
    )
    steps = {
        "staged_rows": staged,
        "keyed_rows": keyed,
        "records": deduped,
        "clean_rows": clean,
    }
    return row_counts(steps).selectExpr(
        "staged_rows",
        "staged_rows - keyed_rows as blank_key_rows",
        "keyed_rows - records as superseded_rows",
        "records - clean_rows as invalid_rows",
        "clean_rows",
    )
