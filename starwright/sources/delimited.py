r"""Parse delimited files into staging rows of string columns.

Each record is one line, so files of any size are splittable and a malformed quote can't corrupt
later records. A field that starts with a double quote is quoted: it may contain delimiters, and
quotes are escaped by doubling. All other quotes and all backslashes are literal. `\N` is null.

Fields are split with built-in regex functions rather than `from_csv`, which silently repairs
malformed quoting and reads an empty field as null.
"""

import logging
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starwright.operators.dedup import LOADED_AT
from starwright.runtime import files
from starwright.sources.feeds import Feed

log = logging.getLogger(__name__)

LINES_SCHEMA = (
    "file_id bigint, line_no bigint, received_at timestamp_ntz, line_text string"
)
SKIPPED = "skipped"
REJECTED = "rejected"
STAGED = "staged"

_NULL_MARKER = r"\N"
_SPLIT_START_COLUMN = "split_start"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def read_raw_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read all lines under `folder` recursively, with file modification time (UTC) as `received_at`.

    Only a line feed ends a line. Invalid UTF-8 bytes become replacement characters.
    """
    lines = reader.options(lineSep="\n", recursiveFileLookup=True).text(folder)
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    return lines.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias(_SPLIT_START_COLUMN),
        F.timestamp_add("MICROSECOND", modified_micros, epoch).alias("received_at"),
        F.make_valid_utf8("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to a batch of raw lines. Archived lines are returned unchanged.

    Each task reads a split's lines in order and assigns sequential ids. A separate scan counts the
    lines per split, which avoids shuffling them. One offset per split is broadcast, which is
    smaller than the list of splits that Spark already holds.
    """
    if _SPLIT_START_COLUMN not in lines.columns:
        return lines
    spark = lines.sparkSession
    # Both scans must use the same file splits, even if the executor count changes during planning.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    lines = lines.withColumn("_serial", F.monotonically_increasing_id())
    splits = lines.groupBy("file_id", _SPLIT_START_COLUMN).agg(
        F.max("_serial").alias("last"), F.count("*").alias("lines")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy(_SPLIT_START_COLUMN)
    )
    offsets = splits.select(
        "file_id", _SPLIT_START_COLUMN, (running_count - F.col("last")).alias("shift")
    )
    return lines.join(
        F.broadcast(offsets), ["file_id", _SPLIT_START_COLUMN], "left"
    ).selectExpr(
        "file_id", "file_name", "_serial + shift as line_no", "received_at", "line_text"
    )


def read_archived_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read lines from a Parquet archive, which stores file ids but no file names."""
    lines = reader.schema(LINES_SCHEMA).parquet(path)
    null_file_name = F.lit(None).cast("string").alias("file_name")
    return lines.select(
        "file_id", null_file_name, "line_no", "received_at", "line_text"
    )


def unread_files(spark: SparkSession, source: str, feed: Feed) -> list[str]:
    """Return the feed's hidden files, which Spark ignores, and log a warning if there are any."""
    hidden = files.list_hidden_paths(spark, feed.files_path(source))
    if hidden:
        log.warning(
            "not loaded, as their names start with _ or a dot: %s", ", ".join(hidden)
        )
    return hidden


def has_received_files(spark: SparkSession, source: str, feed: Feed) -> bool:
    """Check whether `source` contains raw or archived files for this feed."""
    paths = (feed.files_path(source), feed.lines_path(source))
    return any(files.exists(spark, path) for path in paths)


def read_received_lines(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read the feed's folder of delimited files if it exists, otherwise its line archive."""
    if files.exists(spark, feed.files_path(source)):
        return add_line_numbers(read_raw_lines(spark.read, feed.files_path(source)))
    return read_archived_lines(spark.read, feed.lines_path(source))


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Strip the carriage return from CRLF line endings and assign each line an `outcome`.

    Headers and blank lines are skipped. A line is rejected if a quoted field doesn't close right
    before a delimiter or the end of the line. All others are staged.
    """
    text = F.col("line_text")
    delimiter = re.escape(feed.delimiter)
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^{delimiter}]*+)'
    is_valid = ~text.contains('"') | text.rlike(
        rf"^{field_pattern}(?:{delimiter}{field_pattern})*+\z"
    )
    outcome = (
        F.when(F.col("line_no").eqNullSafe(1) | (F.trim(text) == ""), SKIPPED)
        .when(is_valid, STAGED)
        .otherwise(REJECTED)
    )
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.withColumn("line_text", text_without_cr).withColumn("outcome", outcome)


def staged_rows(
    classified: DataFrame, feed: Feed, loaded_at: datetime | None = None
) -> DataFrame:
    """Parse each staged line into a row, timestamped with `loaded_at` or else its `received_at`.

    Missing fields are null and extra ones are ignored. Values are not trimmed, truncated or cast.
    """
    text = F.col("line_text")
    delimiter = re.escape(feed.delimiter)
    field_pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{delimiter}]*+){delimiter}")
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(feed.delimiter)), field_pattern, 1
    )
    fields = F.when(text.contains('"'), raw_fields).otherwise(F.split(text, delimiter))
    load_time = (
        F.lit(str(loaded_at)).cast("timestamp_ntz")
        if loaded_at
        else F.col("received_at")
    )
    column_exprs = (
        f"get(values, {index}) as {name}" for index, name in enumerate(feed.columns)
    )
    return (
        classified.filter(F.col("outcome") == STAGED)
        .select(
            F.transform(fields, _parse_field).alias("values"),
            load_time.alias(LOADED_AT),
        )
        .selectExpr(*column_exprs, LOADED_AT)
    )


def _parse_field(raw: Column) -> Column:
    unquoted = F.replace(
        F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    is_null = raw.isin(_NULL_MARKER, f'"{_NULL_MARKER}"')
    return F.when(is_null, None).when(raw.startswith('"'), unquoted).otherwise(raw)


def read_received_rows(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read the feed's received files and parse them into staging rows."""
    unread_files(spark, source, feed)
    return staged_rows(
        classify_lines(read_received_lines(spark, source, feed), feed), feed
    )


def line_counts() -> list[Column]:
    """Return aggregate expressions that count classified lines, in total and per outcome."""
    aliases = {
        SKIPPED: "skipped_lines",
        REJECTED: "rejected_lines",
        STAGED: "staged_rows",
    }
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in aliases.items()
    )
    return [F.count("*").alias("total_lines"), *counts]
