"""Stream files into warehouse tables, applying each micro-batch exactly once.

No job sets a watermark: corrections may arrive months late and must still be applied.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starwright.operators.frames import literal_rows
from starwright.runtime import files
from starwright.sources import delimited
from starwright.sources.feeds import Feed
from starwright.sources.warehouse import Transaction, Warehouse

# Per-record state outgrows the heap, so use RocksDB to keep it on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint is out of sync with its target table."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all data that arrived since its last run and then stops, which
    suits scheduled jobs. With an interval in `every`, such as "5 minutes", it runs until stopped.
    `files_per_batch` splits a backlog into micro-batches so that progress survives a failure.
    """

    every: str | None = None
    files_per_batch: int = 1000


def _stream_reader(spark: SparkSession, trigger: TriggerConfig) -> DataStreamReader:
    # With the default maxFileAge, Spark skips files over a week older than the newest it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only `path`, as file streams accept globs but not single files."""
    folder, _, name = path.rpartition("/")
    return files.join(files.escape_glob(folder), f"{{{name}}}")


def read_staging_stream(
    spark: SparkSession, source: str, feed: Feed, trigger: TriggerConfig
) -> DataFrame:
    """Read a feed's staging table as a file stream."""
    return (
        _stream_reader(spark, trigger)
        .schema(feed.schema)
        .parquet(_to_glob_pattern(feed.staged_path(source)))
    )


def read_lines_stream(
    spark: SparkSession, source: str, feed: Feed, trigger: TriggerConfig
) -> DataFrame:
    """Stream the lines of a feed's raw or archived files; callers add line numbers per batch."""
    if files.exists(spark, feed.files_path(source)):
        delimited.unread_files(spark, source, feed)
        return delimited.read_raw_lines(
            _stream_reader(spark, trigger), feed.files_path(source)
        )
    return delimited.read_archived_lines(
        _stream_reader(spark, trigger), _to_glob_pattern(feed.lines_path(source))
    )


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that writes each micro-batch to a warehouse `table` using `apply`."""

    warehouse: Warehouse
    table: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"
    state_per_record: bool = False

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream's progress and state."""
        return files.join(self.warehouse.root, "_streams", self.table)

    def _identify(self, batch_id: int) -> dict:
        """Return a batch's unique fingerprint: its query ID, batch ID and a hash of its offsets."""
        metadata, offsets = (
            files.read_bytes(self.warehouse.spark, files.join(self.checkpoint, name))
            for name in ("metadata", f"offsets/{batch_id}")
        )
        offsets_hash = hashlib.sha256(offsets).hexdigest()
        return {
            "stream": json.loads(metadata)["id"],
            "number": batch_id,
            "plan": offsets_hash,
        }

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently, recording its fingerprint in the same transaction.

        If the job fails between that commit and Spark's, the replayed batch is detected and
        skipped. Any batch other than the last committed or the next is rejected, since continuing
        would lose or duplicate rows.
        """
        progress_key = f"last batch of {self.table}"
        current_batch = self._identify(batch_id)
        last_batch = (
            self.warehouse.notes.get(progress_key)
            if self.table in self.warehouse
            else None
        )
        if current_batch == last_batch:
            # Spark saves state as the rows are consumed, so a replayed batch must still be read.
            batch_df.write.format("noop").mode("append").save()
            return
        expected = (
            (last_batch["stream"], last_batch["number"] + 1)
            if last_batch
            else (current_batch["stream"], 0)
        )
        if (current_batch["stream"], batch_id) != expected:
            raise CheckpointMismatchError(
                f"the checkpoint {self.checkpoint} is out of step with the stored {self.table}; "
                "restore the two together, or stream into a new target"
            )
        with self.warehouse.transaction(f"{self.table} batch {batch_id}") as txn:
            self.apply(txn, batch_df)
            txn.notes[progress_key] = current_batch

    def start(self, trigger: TriggerConfig) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint inside the warehouse."""
        spark = self.warehouse.spark
        trigger_kwargs = (
            {"processingTime": trigger.every}
            if trigger.every
            else {"availableNow": True}
        )
        with _with_default_conf(
            spark, _ROCKSDB_STATE_CONF if self.state_per_record else {}
        ):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.apply_once)
                .trigger(**trigger_kwargs)
                .start()
            )

    def result(self) -> DataFrame:
        """Return the target table, creating an empty one if no data has arrived yet."""
        if self.table not in self.warehouse:
            with self.warehouse.transaction(f"{self.table} created") as txn:
                self.apply(txn, literal_rows(txn.spark, self.stream.schema, []))
        return self.warehouse.read(self.table)

    def run(self, trigger: TriggerConfig) -> DataFrame:
        """Run the stream until it terminates and return the target table."""
        run_streams([self], trigger)
        return self.result()


def run_streams(jobs: Iterable[StreamingJob], trigger: TriggerConfig) -> None:
    """Run streaming jobs until all terminate. If one fails, stop the others and raise its error."""
    active_queries = []
    try:
        for job in jobs:
            active_queries.append(job.start(trigger))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` unset in the session; a stream copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
