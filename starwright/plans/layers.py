"""Run a build as a sequence of layers, each committed atomically."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame

from starwright.operators.constraints import KeyCheck, TableKeys, enforce_keys
from starwright.operators.key_sets import KeySet
from starwright.runtime.parallel import parallel_map
from starwright.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

Report = dict[str, Any]


@dataclass(frozen=True)
class Layer:
    """A build step that writes tables derived from upstream layers and reports metrics.

    `scope` identifies its inputs and output tables when the name alone doesn't.
    """

    name: str
    build: Callable[[Transaction], Report]
    scope: str = ""


class LayerFailedError(RuntimeError):
    """Raised when a layer fails. Its writes are discarded; earlier layers stay committed."""

    def __init__(self, layer: str, root: str):
        super().__init__(f"the build of {root} stopped in its {layer} layer")
        self.layer = layer


def run_layers(
    warehouse: Warehouse, layers: Sequence[Layer], resume: bool = False
) -> dict[str, Report]:
    """Build `layers` in order and return each layer's report.

    With `resume`, skip the layers completed by the previous run, up to the first one whose scope
    (tables, source or settings) has changed.
    """
    plan = {layer.name: layer.scope for layer in layers}
    prev_reports, prev_plan = (
        warehouse.notes.get(key, {}) if resume else {}
        for key in ("finished", "planned")
    )
    skipped_layers = takewhile(
        lambda name: name in prev_reports and prev_plan[name] == plan[name], plan
    )
    reports = {name: prev_reports[name] for name in skipped_layers}
    if resume and (incomplete_layer := get_incomplete_layer(warehouse)):
        log.info("%s: resuming at the %s layer", warehouse.root, incomplete_layer)
    with warehouse.transaction("start") as txn:
        txn.notes.update(
            run=txn.notes.get("run", 0) + 1, planned=plan, finished=reports
        )
    for layer in layers[len(reports) :]:
        try:
            with warehouse.transaction(layer.name) as txn:
                reports = reports | {layer.name: layer.build(txn)}
                txn.notes["finished"] = reports
        except Exception as error:
            raise LayerFailedError(layer.name, warehouse.root) from error
        log.info(
            "%s: %s layer finished: %s", warehouse.root, layer.name, reports[layer.name]
        )
    return reports


def get_incomplete_layer(warehouse: Snapshot) -> str | None:
    """Return the latest run's first incomplete layer, if any, even if its process was killed."""
    notes = warehouse.notes
    return next(
        (name for name in notes.get("planned", []) if name not in notes["finished"]),
        None,
    )


def check_tables(
    txn: Transaction, keys: Mapping[str, TableKeys], tables: Collection[str]
) -> Report:
    """Enforce key constraints on the full stored tables and report their row counts."""
    checks = {
        table: KeyCheck(
            txn.read(table),
            keys[table].primary,
            {
                column: txn.read(parent)
                for column, parent in keys[table].foreign_in(txn)
            },
        )
        for table in tables
    }
    return enforce_keys(checks)


def check_written_rows(
    txn: Transaction,
    keys: Mapping[str, TableKeys],
    written_dfs: Mapping[str, DataFrame],
) -> None:
    """Enforce key constraints on stored rows that share a key with newly appended or merged rows.

    All other rows were validated when written, so only the affected key ranges are read.
    """

    def build_key_check(table: str) -> KeyCheck:
        df = written_dfs[table]
        primary_key = keys[table].primary
        parent_dfs = {
            column: KeySet(df.select(column)).matching(txn.read(parent))
            for column, parent in keys[table].foreign_in(txn)
        }
        return KeyCheck(
            KeySet(df.select(primary_key)).matching(txn.read(table)),
            primary_key,
            parent_dfs,
        )

    enforce_keys(parallel_map(txn.spark, written_dfs, build_key_check))
