"""Deduplication operators.

Every operator deduplicates within each input partition before shuffling, so even a heavily skewed
key reaches its reducer as one row per map task.

Strings are compared exactly. With `collated`, case, accents and trailing spaces are ignored, as in
the default collation of many databases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.text import collation_key
from starwright.operators.packing import (
    PACKED_COL,
    VERBATIM_COL,
    pack,
    get_packable_columns,
    unpack,
)
from starwright.operators.repeats import split_duplicate_candidates

LOADED_AT = "loaded_at"


def text_columns(staged: DataFrame) -> list[str]:
    """Return the staging table columns that came from the source file."""
    return [name for name in staged.columns if name != LOADED_AT]


def drop_blank_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Trim the key columns and drop rows where any of them is null or empty."""
    for key in keys:
        rows = rows.withColumn(key, F.trim(key)).filter(F.col(key) != "")
    return rows


def keep_first(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark plans the rank filter as a map-side group limit.

    The window is partitioned by a hash first because Spark sorts fastest when rows differ in their
    first eight bytes, and long IDs tend to share a prefix.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.hash(*keys), *keys).orderBy(*order)
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_latest(
    staged: DataFrame, key: str, collated: bool = False
) -> DataFrame:
    """Return the most recently loaded row for each non-blank key, with the key trimmed.

    Ties within a load are broken by the remaining columns, in schema order with nulls first, so the
    result doesn't depend on physical row order.
    """
    value_cols = [name for name in text_columns(staged) if name != key]
    valid_df = drop_blank_keys(staged, key)
    order = [F.desc(LOADED_AT), *value_cols]
    if collated:
        return keep_first(valid_df, [collation_key(key)], [*order, key])
    if get_packable_columns(staged, but=[key]) != value_cols:
        return keep_first(valid_df, [key], order)
    latest_df = keep_first(
        pack(valid_df, value_cols), [key], [F.desc(LOADED_AT), PACKED_COL]
    )
    return unpack(latest_df, value_cols).select(*staged.columns)


def deduplicate_latest_stored(
    staged: DataFrame, key: str, scratch_dir: str | None = None
) -> DataFrame:
    """Apply `deduplicate_latest` to a stored table, shuffling only the duplicate candidates.

    Duplicate keys are computed eagerly and materialized under `scratch_dir`.
    """
    unique_df, candidates_df = split_duplicate_candidates(
        drop_blank_keys(staged, key), key, scratch_dir
    )
    return unique_df.unionByName(deduplicate_latest(candidates_df, key))


def count_exact_duplicates(staged: DataFrame) -> DataFrame:
    """Return each distinct record with its latest load time and its row count in `copies`.

    The text columns are grouped as one struct, which Spark hashes and shuffles as a single value.
    For a wide feed this takes a third less time than grouping by individual columns.
    """
    return (
        staged.groupBy(F.struct(*text_columns(staged)).alias("_texts"))
        .agg(F.max(LOADED_AT).alias(LOADED_AT), F.count("*").alias("copies"))
        .select("_texts.*", LOADED_AT, "copies")
    )


def _with_collation_key(rows: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Add one collation `_key` for all `text_cols`. JSON preserves column boundaries and nulls."""
    serialized_df = rows.withColumn(
        "_record", F.to_json(F.array(*map(F.rtrim, text_cols)))
    )
    return serialized_df.withColumn("_key", collation_key("_record"))


def deduplicate_records(staged: DataFrame, collated: bool = False) -> DataFrame:
    """Remove duplicates from a staging table, keeping each record's latest load time."""
    if collated:
        text_cols = text_columns(staged)
        keyed_df = _with_collation_key(staged, text_cols)
        return keep_first(keyed_df, ["_key"], [F.desc(LOADED_AT), *text_cols]).select(
            *text_cols, LOADED_AT
        )
    return count_exact_duplicates(staged).drop("copies")


def deduplicate_in_load_order(staged: DataFrame, collated: bool = False) -> DataFrame:
    """Deduplicate records and sort by load time, then text columns. Rows are shuffled packed."""
    text_cols = text_columns(staged)
    if collated:
        deduplicated_df = pack(deduplicate_records(staged, collated), text_cols)
    else:
        grouped = pack(staged, text_cols).groupBy(PACKED_COL, VERBATIM_COL)
        deduplicated_df = grouped.agg(F.max(LOADED_AT).alias(LOADED_AT))
    return unpack(deduplicated_df.orderBy(LOADED_AT, PACKED_COL), text_cols).select(
        *text_cols, LOADED_AT
    )


def latest_record_agg(columns: Sequence[str]) -> Column:
    """Aggregate to the record `deduplicate_latest` keeps: a struct of `columns` and load time."""
    age = F.expr(f"timestamp_ntz '1970-01-01 00:00:00' - {LOADED_AT}").alias("_age")
    return F.min(F.struct(age, *columns, LOADED_AT)).dropFields("_age")


def deduplicate_collated(staged: DataFrame) -> DataFrame:
    """Deduplicate records, ignoring case, accents and trailing spaces.

    The latest record in each group is kept unchanged. `spellings` counts the distinct variants in
    the group, and `row_count` counts its input rows.
    """
    text_cols = text_columns(staged)
    merged_df = (
        _with_collation_key(count_exact_duplicates(staged), text_cols)
        .groupBy("_key")
        .agg(
            latest_record_agg(text_cols).alias("survivor"),
            F.count("*").alias("spellings"),
            F.sum("copies").alias("row_count"),
        )
    )
    return merged_df.select("survivor.*", "spellings", "row_count")
