"""Execution helpers for corpus operators: Arrow UDFs on small batches, and materialization."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import starwright
from starwright.runtime import files, scratch

# Working arrays take about 20x the size of a batch's text, so this bounds Python worker memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "starwright.zip"

_archive_lock = threading.Lock()


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package = Path(starwright.__file__).parent
    with _archive_lock:
        if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            path = files.join(scratch.create_temp_folder(spark).path, _ARCHIVE)
            files.create_file_atomically(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF that calls `function` with one Arrow array per argument."""
    _prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    return F.arrow_udf(apply, from_arrow_type(result))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `function`, which yields dicts of columns, to each partition's Arrow batches."""
    _prepare_session(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, schema) for columns in function(batches)
        )

    return rows.mapInArrow(apply, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], dict], schema: pa.Schema
) -> DataFrame:
    """Group `rows` by `key` and apply `function` to each group. Groups must be bounded in size."""
    _prepare_session(rows.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(group), schema)

    return rows.groupBy(key).applyInArrow(apply, from_arrow_schema(schema))


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `key`. Either side of a group may be empty."""
    _prepare_session(left.sparkSession)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(left_group, right_group), schema)

    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(apply, from_arrow_schema(schema))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing columns of the same name.

    The struct is evaluated once per row, however many downstream filters and projections use it.
    """
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, F.explode(F.array(struct)))
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize_and_clean_shuffles(
    rows: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Materialize `rows` to shared scratch storage and clean up the upstream shuffle files."""
    spark = rows.sparkSession
    path = files.join(
        parent_dir or scratch.create_temp_folder(spark).path, uuid.uuid4().hex
    )
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> None:
    """Write `rows` to a new Parquet folder and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
