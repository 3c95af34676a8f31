"""Helpers for building and combining DataFrames without joins."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that names the source of each row."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def cross_join_aggregates(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row aggregates into one row. Their column names must not overlap."""
    union_df = union_by_name(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    return cross_join_aggregates(
        df.agg(F.count("*").alias(name)) for name, df in tables.items()
    )


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on `columns` so that later filters reuse their computed values.

    The optimizer would otherwise inline their expressions into the filter, regardless of cost.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from a plan literal; `createDataFrame` would start Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    rows_array = F.from_json(F.lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def create_label_rows(
    spark: SparkSession, column: str, labels: Iterable[str]
) -> DataFrame:
    """Create one row per label. Union these in before aggregating to preserve empty groups."""
    return literal_rows(spark, StructType().add(column, "string"), zip(labels))
