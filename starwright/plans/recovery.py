"""Build both warehouses together and use fault injection to verify that failed builds resume."""

import logging
from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.campaign.catalog import Campaign
from starwright.operators.frames import union_by_name
from starwright.plans import campaign_build, sales_build
from starwright.plans.layers import Layer, LayerFailedError, run_layers
from starwright.runtime import scratch
from starwright.runtime.parallel import parallel_map
from starwright.sales.catalog import Sales
from starwright.sources.catalog import Catalog
from starwright.sources.warehouse import Transaction

log = logging.getLogger(__name__)

LAYER_BUILDERS = {Sales: sales_build.layers, Campaign: campaign_build.layers}

_TABLES = {
    Sales: {
        "clean": tuple(sales_build.CLEAN_TABLES.values()),
        "star": sales_build.STAR_TABLES,
    },
    Campaign: {"clean": ("clean_contacts",), "star": campaign_build.STAR_TABLES},
}

_PARTIAL_STAR_BUILDERS = {
    Sales: lambda txn: sales_build.store_tables(txn, ["dim_customers", "dim_date"]),
    Campaign: lambda txn: campaign_build.store_dimensions(
        txn, ["dim_campaign", "dim_month"]
    ),
}


class InjectedFailure(Exception):
    """Raised deliberately to simulate a failure during a recovery drill."""


def table_status(spark: SparkSession, target: str) -> DataFrame:
    """List each clean and star table in `target` with its row count and the run that wrote it."""
    status_dfs = []
    for subject, layers in _TABLES.items():
        warehouse = subject.open_warehouse(spark, target)
        status_dfs += [
            warehouse.read(table).agg(
                F.lit(table).alias("table_name"),
                F.lit(subject.subject).alias("warehouse"),
                F.lit(layer).alias("layer"),
                F.lit(warehouse.tables[table].run).alias("written_by_run"),
                F.count("*").alias("row_count"),
            )
            for layer, tables in layers.items()
            for table in tables
            if table in warehouse
        ]
    if not status_dfs:
        raise LookupError(f"{target} holds no clean or star tables")
    return union_by_name(status_dfs)


def _run_until_failure(
    subject: type[Catalog], spark: SparkSession, target: str, finished: Sequence[Layer]
) -> None:
    def fail_after_partial_write(txn: Transaction) -> NoReturn:
        _PARTIAL_STAR_BUILDERS[subject](txn)
        raise InjectedFailure

    try:
        run_layers(
            subject.open_warehouse(spark, target),
            [*finished, Layer("star", fail_after_partial_write)],
        )
    except LayerFailedError as error:
        if not isinstance(error.__cause__, InjectedFailure):
            raise
        log.info("drill: %s", error)


def warehouse_resume_after_stop(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run a recovery drill on the data staged in `source` and return the final `table_status`.

    The first run completes both clean layers and fails partway through both star layers. The
    second resumes solely from the state in `target`, reusing the clean layers and building the
    star schemas in full.
    """
    target = target or scratch.create_temp_folder(spark).path

    def run_drill(subject: type[Catalog]) -> None:
        staged, clean, star, _ = LAYER_BUILDERS[subject](source, already_staged=True)
        _run_until_failure(subject, spark, target, [staged, clean])
        run_layers(
            subject.open_warehouse(spark, target), [staged, clean, star], resume=True
        )

    parallel_map(spark, LAYER_BUILDERS, run_drill)
    return table_status(spark, target)
