"""Primary and foreign key checks. Parquet enforces neither, so jobs validate before committing.

Both checks count rows per key value using partial aggregation instead of joins, so hot keys don't
cause skew.
"""

from collections.abc import Container, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.frames import (
    create_label_rows,
    union_by_name,
    union_with_source,
)


class ConstraintViolation(Exception):
    """Raised when a table violates one of its key constraints."""


@dataclass(frozen=True)
class TableKeys:
    """A table's primary key, and the parent table of each of its foreign keys.

    A foreign key has the same column name in the parent.
    """

    primary: str
    foreign: Mapping[str, str] = field(default_factory=dict)

    def foreign_in(self, tables: Container[str]) -> list[tuple[str, str]]:
        """Return (column, parent) pairs for the foreign keys that reference one of `tables`."""
        return [
            (column, parent)
            for column, parent in self.foreign.items()
            if parent in tables
        ]


class KeyCheck(NamedTuple):
    """A DataFrame to validate, its primary key, and the parent DataFrame of each foreign key."""

    rows: DataFrame
    primary: str
    parents: Mapping[str, DataFrame]


def primary_key_report(df: DataFrame, key: str) -> DataFrame:
    """Count all rows (`row_count`) and those with a null or duplicate key (`broken_rows`)."""
    key_count = F.col("count")
    is_invalid = F.col(key).isNull() | (key_count > 1)
    totals_df = (
        df.groupBy(key)
        .count()
        .agg(F.sum(key_count), F.sum(F.when(is_invalid, key_count)))
    )
    return totals_df.toDF("row_count", "broken_rows").fillna(0)


def foreign_key_report(
    child_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows, nulls and orphans for each foreign key in a single pass over `child_df`."""

    def to_key_struct(column: str):
        return F.struct(
            F.lit(column).alias("child_column"),
            F.col(column).cast("string").alias("value"),
        )

    child_keys_df = child_df.select(
        F.inline(F.array(*map(to_key_struct, parents))), F.lit(1).alias("uses")
    )
    parent_key_dfs = [
        parent_df.select(
            F.inline(F.array(to_key_struct(column))), F.lit(True).alias("known")
        )
        for column, parent_df in parents.items()
    ]
    counts_df = (
        union_by_name(
            [
                child_keys_df,
                *parent_key_dfs,
                create_label_rows(child_df.sparkSession, "child_column", parents),
            ]
        )
        .groupBy("child_column", "value")
        .agg(F.count("uses").alias("uses"), F.count("known").alias("known"))
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col("known") == 0)
    return counts_df.groupBy("child_column").agg(
        F.sum("uses").alias("child_rows"),
        F.sum(F.when(is_null, F.col("uses")).otherwise(0)).alias("null_references"),
        F.sum(F.when(is_orphan, F.col("uses")).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def enforce_keys(checks: Mapping[str, KeyCheck]) -> dict[str, int]:
    """Validate all tables in one Spark action. Return their row counts or raise on a violation."""
    table_reports = {}
    for table, (df, primary_key, parents) in checks.items():
        rule = F.lit(f"primary key {table}.{primary_key}")
        reports = [primary_key_report(df, primary_key).withColumn("rule", rule)]
        if parents:
            reports.append(
                foreign_key_report(df, parents).select(
                    F.concat(F.lit(f"foreign key {table}."), "child_column").alias(
                        "rule"
                    ),
                    F.col("orphan_rows").alias("broken_rows"),
                )
            )
        table_reports[table] = union_by_name(reports)
    results = sorted(
        union_with_source("table", table_reports).collect(), key=lambda row: row.rule
    )
    violations = [
        f"{row.broken_rows} rows break {row.rule}" for row in results if row.broken_rows
    ]
    if violations:
        raise ConstraintViolation("; ".join(violations))
    return {row.table: row.row_count for row in results if row.row_count is not None}


def enforce_gapless(df: DataFrame, key: str) -> None:
    """Raise unless `key` is contiguous from 1 to the row count. Assumes the key is unique."""
    row_count, min_key, max_key = df.agg(F.count("*"), F.min(key), F.max(key)).first()
    if row_count and (min_key, max_key) != (1, row_count):
        raise ConstraintViolation(
            f"{key} runs from {min_key} to {max_key} over {row_count} rows"
        )
