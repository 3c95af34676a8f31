"""Change data capture (CDC): row-level change sets between two snapshots of a keyed table.

A change set has a `change` column ('insert', 'update' or 'delete') followed by the table's
columns, which hold the new row, or the old one for a delete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE_COL = "change"
PREVIOUS_ROW_COL = "previous"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one change per key whose row differs, with the old row in the `previous` struct."""
    row = F.struct(*new_df.columns)
    old, new = F.col(PREVIOUS_ROW_COL), F.col("_new")
    joined_df = old_df.select(key, row.alias(PREVIOUS_ROW_COL)).join(
        new_df.select(key, row.alias("_new")), key, "full"
    )
    change_type = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        joined_df.filter(~old.eqNullSafe(new))
        .select(
            change_type.alias(CHANGE_TYPE_COL),
            F.coalesce(new, old).alias("_row"),
            PREVIOUS_ROW_COL,
        )
        .select(CHANGE_TYPE_COL, "_row.*", PREVIOUS_ROW_COL)
    )


def as_upserts(df: DataFrame) -> DataFrame:
    """Return a change set that upserts every row of `df`."""
    return df.select(F.lit(UPDATE).alias(CHANGE_TYPE_COL), "*")


def get_postimages(changes: DataFrame) -> DataFrame:
    """Return the new versions of inserted and updated rows."""
    return changes.filter(F.col(CHANGE_TYPE_COL) != DELETE).drop(
        CHANGE_TYPE_COL, PREVIOUS_ROW_COL
    )


def get_preimages(changes: DataFrame) -> DataFrame:
    """Return the previous versions of updated and deleted rows."""
    return changes.filter(F.col(CHANGE_TYPE_COL) != INSERT).select(
        f"{PREVIOUS_ROW_COL}.*"
    )


def visible_changes(changes: DataFrame, hidden_cols: Sequence[str]) -> DataFrame:
    """Drop preimages, `hidden_cols`, and updates that affect only those columns."""
    visible_cols = changes.drop(CHANGE_TYPE_COL, PREVIOUS_ROW_COL, *hidden_cols).columns
    is_unchanged = F.struct(*visible_cols) == F.struct(
        *(F.col(PREVIOUS_ROW_COL)[name].alias(name) for name in visible_cols)
    )
    return changes.filter((F.col(CHANGE_TYPE_COL) != UPDATE) | ~is_unchanged).select(
        CHANGE_TYPE_COL, *visible_cols
    )


def get_affected_values(changes: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of `column` in changed rows, before or after the change."""
    return changes.select(
        F.explode(F.array(column, f"{PREVIOUS_ROW_COL}.{column}")).alias(column)
    ).distinct()
