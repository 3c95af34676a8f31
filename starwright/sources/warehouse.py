"""A directory of Parquet tables with atomic, multi-table transactions.

    <root>/_log/0000000007.json      the folders that make up each table as of commit 7
    <root>/fact_sales/<id>/          full contents, appended rows or a change set
    <root>/top_products/current/     the latest version of an export or model, for external readers

Every write goes to a new folder and becomes visible once a commit record references it. Until then
readers see the previous snapshot, and data written by a failed transaction is ignored. Appends and
merges write only the new rows, regardless of table size; `compact` consolidates them in a separate
transaction. Data is never overwritten or deleted: `unused_folders` lists what a retention job may
remove.

Threads in one application may write to different tables concurrently. If two applications write
concurrently, the second to commit fails.
"""

import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.changes import CHANGE_TYPE_COL, get_postimages
from starwright.operators.dedup import keep_first
from starwright.operators.frames import union_by_name
from starwright.operators.key_sets import KeySet
from starwright.operators.packing import pack, get_packable_columns, unpack
from starwright.runtime import files, scratch
from starwright.settings import Settings

_LOG_DIR = "_log"
_CHANGE_SET = "_change_set"
_CURRENT = "current"
# Holds uncommitted and superseded versions of outputs.
_OTHER_OUTPUTS = "other_outputs"


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: an optional sort column within files and partition column.

    `hidden` columns are stored for the jobs that maintain the table and omitted from default reads.
    """

    sort_by: str | None = None
    partition_by: str | None = None
    hidden: Sequence[str] = ()


@dataclass(frozen=True)
class TableMetadata:
    """A table's entry in the transaction log; `run` is the build that last replaced it.

    `compacted` maps each partition rewritten out of `base` to its current folder. The last
    `pending` entries of `appends` have not yet been propagated to downstream tables.
    """

    schema: dict
    run: int
    base: str
    built_from: list[str] = field(default_factory=list)
    layout: TableLayout = TableLayout()
    is_copy: bool = False
    compacted: dict[str, str] = field(default_factory=dict)
    appends: list[str] = field(default_factory=list)
    pending: int = 0
    change_sets: list[str] = field(default_factory=list)
    key: str | None = None

    def in_partitions(self, values: Sequence[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return F.col(self.layout.partition_by).cast("string").isin(*values)


class Snapshot:
    """A point-in-time view of `tables`, `outputs` (exports, models) and job metadata (`notes`)."""

    def __init__(
        self, spark: SparkSession, root: str, original: "Snapshot | None" = None
    ):
        self.spark = spark
        self.root = root
        self.database: str | None = original.database if original else None
        self.tables: dict[str, TableMetadata] = (
            dict(original.tables) if original else {}
        )
        self.outputs: dict[str, str] = dict(original.outputs) if original else {}
        self.notes: dict[str, Any] = dict(original.notes) if original else {}
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def settings(self) -> Settings:
        """The settings the warehouse was built with."""
        return Settings.noted_in(self.notes)

    def read(self, name: str, hidden: bool = False) -> DataFrame:
        """Return a table's current rows, including hidden columns if `hidden` is set."""
        if name not in self:
            raise LookupError(f"the warehouse at {self.root} has no table {name}")
        table = self.tables[name]
        df = self._rows(table)
        return df if hidden else df.drop(*table.layout.hidden)

    def settled_and_pending(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Split a table into rows already propagated downstream and rows still pending."""
        table = self.tables[name]
        propagated_count = len(table.appends) - table.pending
        propagated_df = self._rows(
            replace(table, appends=table.appends[:propagated_count])
        )
        pending = table.appends[propagated_count:]
        return propagated_df, (
            self._scan(propagated_df.schema, *pending)
            if pending
            else propagated_df.limit(0)
        )

    def version_of(self, name: str) -> str:
        """Return a version token that changes on every write to the table."""
        table = self.tables[name]
        base_folders = sorted({table.base, *table.compacted.values()})
        return "+".join([*base_folders, *table.appends[-1:], *table.change_sets[-1:]])

    def output(self, name: str) -> str:
        """Return the stable path of an export or model, which holds only its current version."""
        return self._path(self.outputs[name])

    def _rows(self, table: TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        base_df = self._scan(schema, table.base)
        dfs = [
            (
                base_df.filter(~table.in_partitions([*table.compacted]))
                if table.compacted
                else base_df
            )
        ]
        for folder in sorted(set(table.compacted.values())):
            partitions = [
                value
                for value, location in table.compacted.items()
                if location == folder
            ]
            dfs.append(
                self._scan(schema, folder).filter(table.in_partitions(partitions))
            )
        if table.appends:
            dfs.append(self._scan(schema, *table.appends))
        if not table.change_sets:
            return union_by_name(dfs)
        schema = schema.add(CHANGE_TYPE_COL, "string").add(_CHANGE_SET, "integer")
        changes_df = self._scan(schema, *table.change_sets)
        unchanged_df = union_by_name(dfs).join(
            changes_df.select(table.key), table.key, "left_anti"
        )
        if len(table.change_sets) > 1:
            changes_df = keep_first(changes_df, [table.key], [F.desc(_CHANGE_SET)])
        return get_postimages(changes_df).drop(_CHANGE_SET).unionByName(unchanged_df)

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        """Read Parquet folders. Managed folders are immutable, so their file listing is cached."""
        cache_key = (*folders, *schema.names)
        if cache_key not in self._scans or ":" in folders[0]:
            df = self.spark.read.schema(schema).parquet(*map(self._path, folders))
            self._scans[cache_key] = df.selectExpr(*schema.names)
        return self._scans[cache_key]

    def _path(self, folder: str) -> str:
        """Resolve a folder: external ones are URIs, managed ones relative so the root can move."""
        return folder if ":" in folder else files.join(self.root, folder)


class Transaction(Snapshot):
    """A snapshot that includes its own uncommitted writes. Write methods return the stored rows.

    Callbacks in `after_commit` run after a successful commit.
    """

    def __init__(self, start: Snapshot, scratch_folder: str):
        super().__init__(start.spark, start.root, start)
        self.drafts: dict[str, str] = {}
        self.after_commit: list[Callable[[], object]] = []
        self.scratch_folder = scratch_folder

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the transaction."""
        return scratch.materialize(rows, self.scratch_folder)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        built_from: Sequence[str] = (),
        layout: TableLayout = TableLayout(),
        is_copy: bool = False,
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Create or replace a table with `rows`.

        The table is invalidated when an upstream table in `built_from` is replaced, so a query
        never mixes tables from different builds. Copies (`is_copy`) are not maintained
        incrementally, so upstream appends and merges invalidate them too.

        `derived` maps columns of `rows` to expressions that recompute them from other columns,
        which keeps them out of the layout's shuffle and sort.
        """
        folder = self._write(name, rows, layout, derived)
        self._start(
            name,
            rows.schema,
            folder,
            built_from=[*built_from],
            layout=layout,
            is_copy=is_copy,
        )
        return self._scan(rows.schema, folder)

    def retire_with(self, name: str, upstream: str) -> None:
        """Add a dependency on `upstream`, a table that was written after this one."""
        table = self.tables[name]
        self.tables[name] = replace(table, built_from=[*table.built_from, upstream])

    def link(self, name: str, path: str, schema: StructType) -> None:
        """Create or replace a table as a read-only reference to external Parquet data."""
        self._start(name, schema, files.qualify_path(self.spark, path))

    def append(self, name: str, rows: DataFrame, pending: bool = False) -> DataFrame:
        """Append `rows` to a table, creating it if it does not exist.

        Set `pending` if this transaction does not propagate the rows to downstream tables.
        Otherwise it must also propagate any previously pending rows.
        """
        if name not in self:
            return self.replace(name, rows)
        table = self.tables[name]
        folder = self._write(name, rows, TableLayout(table.layout.sort_by))
        self._change(
            name,
            appends=[*table.appends, folder],
            pending=pending * (table.pending + 1),
        )
        return self._scan(rows.schema, folder)

    def settle(self, name: str) -> None:
        """Mark all of a table's rows as propagated to downstream tables."""
        self.tables[name] = replace(self.tables[name], pending=0)

    def merge(self, name: str, changes_df: DataFrame, key: str) -> DataFrame:
        """Apply a change set, with one row per non-null `key`, to an existing table."""
        prior_change_sets = self.tables[name].change_sets
        folder = self._write(
            name,
            changes_df.withColumn(_CHANGE_SET, F.lit(len(prior_change_sets))),
            TableLayout(key),
        )
        self._change(name, change_sets=[*prior_change_sets, folder], key=key)
        return self._scan(changes_df.schema, folder)

    def compact(self, name: str) -> None:
        """Compact propagated appends and change sets.

        For a partitioned table, only the affected partitions are rewritten.
        """
        table = self.tables[name]
        pending = table.appends[len(table.appends) - table.pending :]
        if table.layout.partition_by and not table.appends and not table.change_sets:
            return
        df, _ = self.settled_and_pending(name)
        if table.layout.partition_by:
            partitions = self._touched_partitions(table)
            folder = self._write(
                name, df.filter(table.in_partitions(partitions)), table.layout
            )
            table = replace(
                table, compacted=table.compacted | dict.fromkeys(partitions, folder)
            )
        else:
            table = replace(table, base=self._write(name, df, table.layout))
        self.tables[name] = replace(table, appends=pending, change_sets=[])

    def replace_output(self, name: str) -> str:
        """Return a staging path for an export or model, to replace its current one on commit."""
        self.outputs[name] = files.join(name, _CURRENT)
        self.drafts[name] = self._path(_unique_folder_path(_OTHER_OUTPUTS))
        return self.drafts[name]

    def _touched_partitions(self, table: TableMetadata) -> list[str]:
        """Return partitions that rows were written to or moved out of since the last compaction."""
        schema = StructType.fromJson(table.schema)
        affected_df = self._scan(schema, *table.appends, *table.change_sets)
        if table.key:
            pre_merge_df = self._rows(replace(table, change_sets=[]))
            affected_df = union_by_name(
                [
                    affected_df,
                    KeySet(affected_df.select(table.key)).matching(pre_merge_df),
                ]
            )
        partitions_df = affected_df.select(
            F.col(table.layout.partition_by).cast("string")
        ).distinct()
        return [value for (value,) in partitions_df.collect()]

    def _start(self, name: str, schema: StructType, base: str, **metadata) -> None:
        self._retire_dependants(name)
        self.tables[name] = TableMetadata(
            schema.jsonValue(), self.notes.get("run", 0), base, **metadata
        )

    def _change(self, name: str, **metadata) -> None:
        self._retire_dependants(name, only_copies=True)
        self.tables[name] = replace(self.tables[name], **metadata)

    def _retire_dependants(self, name: str, only_copies: bool = False) -> None:
        for downstream, table in self.tables.copy().items():
            if name in table.built_from and (table.is_copy or not only_copies):
                self.tables.pop(downstream, None)
                self._retire_dependants(downstream)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        derived: Mapping[str, Column] | None = None,
    ) -> str:
        if layout.partition_by:
            packable_cols = get_packable_columns(
                rows, but=[layout.partition_by, *(derived or ())]
            )
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rebalanced_df = pack(rows, packable_cols).hint(
                "rebalance", layout.partition_by
            )
            rows = unpack(rebalanced_df, packable_cols).select(*rows.columns)
        if layout.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [layout.partition_by, layout.sort_by])
            )
        if derived:
            rows = rows.withColumns(dict(derived))
        folder = _unique_folder_path(name)
        rows.write.parquet(
            self._path(folder), partitionBy=layout.partition_by, compression="zstd"
        )
        return folder


class Warehouse(Snapshot):
    """The tables under `root` as of the latest commit; an empty folder has no tables.

    Exports are registered as persistent views in `database`, if one is given.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        super().__init__(spark, root)
        self.database = database
        self._lock = threading.Lock()
        self._version = self._latest_version()
        if self._version:
            record = json.loads(
                files.read_text(spark, self._record_path(self._version))
            )
            self.tables = {
                name: TableMetadata(
                    **table | {"layout": TableLayout(**table["layout"])}
                )
                for name, table in record["tables"].items()
            }
            self.outputs = record["outputs"]
            self.notes = record["notes"]

    @contextmanager
    def transaction(self, step: str) -> Iterator[Transaction]:
        """Open a transaction that commits only if the block exits without an exception."""
        with self._lock:
            snapshot = Snapshot(self.spark, self.root, self)
        with scratch.create_temp_folder(self.spark) as scratch_folder:
            txn = Transaction(snapshot, scratch_folder)
            yield txn
        with self._lock:
            path = self._record_path(self._version + 1)
            if files.exists(self.spark, path):
                raise FileExistsError(f"another application has written {path}")
            for name, staging_path in txn.drafts.items():
                self._put_in_place(staging_path, txn.output(name))
            tables = _rebase_changes(txn.tables, snapshot.tables, self.tables)
            outputs = _rebase_changes(txn.outputs, snapshot.outputs, self.outputs)
            notes = _rebase_changes(txn.notes, snapshot.notes, self.notes)
            serialized_tables = {name: asdict(table) for name, table in tables.items()}
            record = {
                "step": step,
                "tables": serialized_tables,
                "outputs": outputs,
                "notes": notes,
            }
            files.create_text(self.spark, path, json.dumps(record))
            self.tables, self.outputs, self.notes = tables, outputs, notes
            self._version += 1
        for callback in txn.after_commit:
            callback()

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which are safe to delete while no job is running."""
        referenced = set()
        for table in self.tables.values():
            referenced.update(
                [
                    table.base,
                    *table.compacted.values(),
                    *table.appends,
                    *table.change_sets,
                ]
            )
        return [
            files.join(self.root, name, version)
            for name in files.list_folder(self.spark, self.root)
            if name != _LOG_DIR
            for version in files.list_folder(self.spark, files.join(self.root, name))
            if re.fullmatch("[0-9a-f]{32}", version)
            and files.join(name, version) not in referenced
        ]

    def _put_in_place(self, staging_path: str, current_path: str) -> None:
        """Publish an output by renaming whole folders, so readers never see a mix of versions."""
        if files.exists(self.spark, current_path):
            files.rename(
                self.spark,
                current_path,
                self._path(_unique_folder_path(_OTHER_OUTPUTS)),
            )
        files.rename(self.spark, staging_path, current_path)

    def _record_path(self, version: int) -> str:
        return files.join(self.root, _LOG_DIR, f"{version:010d}.json")

    def _latest_version(self) -> int:
        """Return the latest committed version.

        Versions are contiguous, so a binary search avoids listing a stream's long commit history.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _unique_folder_path(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"not a table name: {name!r}")
    return files.join(name, uuid.uuid4().hex)


def _rebase_changes(edited: dict, original: dict, latest: dict) -> dict:
    """Apply the edits made since `original` to `latest`, which other threads may have updated."""
    changed = {
        name: value for name, value in edited.items() if original.get(name) != value
    }
    removed = original.keys() - edited.keys()
    return {
        name: value for name, value in (latest | changed).items() if name not in removed
    }
