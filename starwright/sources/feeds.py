"""Feed definitions: the schema and data locations for each type of incoming record.

A source folder may hold any of these per feed, shown here for orders:

    orders/                     delimited files as they were received, in any subfolders
    order_csv_lines.parquet     the same files, archived with one row per line
    stg_orders.parquet          rows that are already staged
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starwright.functions.parsing import ValueFormat
from starwright.operators.dedup import LOADED_AT
from starwright.runtime import files


@dataclass(frozen=True)
class Field:
    """A feed column definition. Staging accepts any string; the column checks report violations."""

    name: str
    width: int
    format: ValueFormat | None = None
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """A feed of one record type. File columns map to `fields` by position; headers are ignored."""

    name: str
    staging_table: str
    lines_table: str
    delimiter: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the string columns, in file order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The staging schema: every field as a string, followed by the load timestamp."""
        string_fields = [StructField(name, StringType()) for name in self.columns]
        return StructType([*string_fields, StructField(LOADED_AT, TimestampNTZType())])

    def parse(self, column: str) -> Column:
        """Parse a staged column to its declared type, returning null for invalid values."""
        return self.fields[self.columns.index(column)].format.parse(F.col(column))

    def files_path(self, source: str) -> str:
        """Return the path to the feed's folder of delimited files."""
        return files.join(source, self.name)

    def lines_path(self, source: str) -> str:
        """Return the path to the feed's line archive."""
        return files.join(source, f"{self.lines_table}.parquet")

    def staged_path(self, source: str) -> str:
        """Return the path to the feed's staging table."""
        return files.join(source, f"{self.staging_table}.parquet")

    def read_staged(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the feed's staging table from a source folder."""
        return spark.read.schema(self.schema).parquet(self.staged_path(source))
