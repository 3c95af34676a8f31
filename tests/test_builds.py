"""Test full warehouse builds: materialization, table replacement and resuming after failure."""

import json
import re
from pathlib import Path

import pytest

from starwright import cli
from starwright.campaign import queries as campaign
from starwright.operators.constraints import ConstraintViolation
from starwright.plans import sales_build
from starwright.plans.layers import (
    Layer,
    LayerFailedError,
    run_layers,
    get_incomplete_layer,
)
from starwright.runtime.parallel import parallel_map
from starwright.sales import queries as sales
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources.warehouse import Warehouse
from tests.comparison import get_physical_plan
from tests.rows import append_received_file, append_staging_rows, item, order


@pytest.fixture(scope="module")
def built(spark, odd_source, tmp_path_factory) -> str:
    """Build both warehouses from edge-case data via the CLI and return the target directory."""
    target_dir = str(tmp_path_factory.mktemp("built"))
    options = ["--source", odd_source, "--target", target_dir, "--already-staged"]
    parallel_map(
        spark,
        cli.SUBJECTS,
        lambda subject: cli.main(["build", subject, *options], spark),
    )
    return target_dir


@pytest.mark.parametrize(
    ("query", "joins"),
    [
        (sales.report_sales_cards, 0),
        (sales.report_category_month_matrix, 1),
        (campaign.kpi_conversion_global, 0),
        (campaign.kpi_conversion_by_channel, 1),
    ],
)
def test_materialized_dimensions_are_joined_only_when_referenced(
    spark, built, query, joins
):
    plan = get_physical_plan(query(spark, built))
    assert plan.count("Join") == joins
    assert not re.search(r"Aggregate\(keys?=\[(customer|product|campana)_id", plan)


def test_year_slicer_prunes_fact_partitions(spark, built):
    plan = get_physical_plan(sales.report_sales_cards(spark, built, {"year": [2024]}))
    assert re.search(r"PartitionFilters: \[[^\]]*year\(order_period", plan)


def test_build_joins_order_items_to_orders_once(spark, built):
    tables = Sales.open_warehouse(spark, built).tables
    assert [
        name for name in tables if "clean_order_items" in tables[name].built_from
    ] == ["fact_sales"]


def test_export_replaces_previous_export(spark, built, capsys):
    before = Sales.open_warehouse(spark, built)
    cli.main(["export", "sales", "--target", built], spark)
    assert json.loads(capsys.readouterr().out) == before.notes["finished"]["mart"]
    after = Sales.open_warehouse(spark, built)
    assert (after.tables, after.outputs) == (before.tables, before.outputs)
    assert len(after.unused_folders()) == len(before.outputs)


def test_cli_reports_status_and_runs_measures_with_slicers(
    spark, built, tmp_path, capsys
):
    cli.main(["status", "--target", built], spark)
    status = json.loads(capsys.readouterr().out)["campaign"]
    assert status["stopped_in"] is None
    assert status["finished"]["star"]["dim_month"] == 12

    output = str(tmp_path / "result")
    options = [
        "--by",
        "mes",
        "--slicer",
        "mes=jan",
        "--slicer",
        "mes=may",
        "--output",
        output,
    ]
    cli.main(["run", "measure_contacts", "--source", built, *options], spark)
    assert {row.mes for row in spark.read.parquet(output).collect()} == {"jan", "may"}
    with pytest.raises(SystemExit, match="takes no by"):
        cli.main(["run", "dim_date", "--source", built, "--by", "year"], spark)


@pytest.mark.parametrize("broken", "abc")
def test_build_resumes_from_failed_layer(spark, target, broken):
    build_log = []

    def make_layers(failing_layer: str | None) -> list[Layer]:
        def make_layer(name: str) -> Layer:
            def build(txn):
                if name == failing_layer:
                    raise OSError("disk full")
                build_log.append((name, txn.notes["run"]))
                return {}

            return Layer(name, build)

        return [make_layer(name) for name in "abc"]

    run_layers(Warehouse(spark, target), make_layers(None))
    with pytest.raises(LayerFailedError, match=f"in its {broken} layer"):
        run_layers(Warehouse(spark, target), make_layers(broken))
    assert get_incomplete_layer(Warehouse(spark, target)) == broken
    run_layers(Warehouse(spark, target), make_layers(None), resume=True)
    assert build_log[3:] == [(name, 2 if name < broken else 3) for name in "abc"]
    assert get_incomplete_layer(Warehouse(spark, target)) is None


def test_key_violation_prevents_star_schema_commit(spark, source, target):
    append_staging_rows(source, ORDERS, [order()])
    append_staging_rows(source, ORDER_ITEMS, [item()])
    warehouse = sales_build.build_from_staged(spark, source, target, star_tables=())
    with warehouse.transaction("damage") as txn:
        txn.append("clean_orders", txn.read("clean_orders"))
    with pytest.raises(LayerFailedError) as exc_info:
        run_layers(warehouse, [sales_build.star_layer()])
    assert isinstance(exc_info.value.__cause__, ConstraintViolation)
    assert "fact_sales" not in Sales.open_warehouse(spark, target)


def test_replacing_table_invalidates_downstream_tables(spark, target):
    warehouse = Warehouse(spark, target)
    lineage = {
        "staged": [],
        "other": [],
        "clean": ["staged"],
        "fact": ["clean", "other"],
    }
    with warehouse.transaction("build") as txn:
        for name, inputs in lineage.items():
            txn.replace(name, spark.range(1), inputs)
    with warehouse.transaction("same rows") as txn:
        txn.compact("staged")
    assert set(Warehouse(spark, target).tables) == set(lineage)
    with warehouse.transaction("other rows") as txn:
        txn.replace("staged", spark.range(2))
    assert set(Warehouse(spark, target).tables) == {"staged", "other"}
    assert len(warehouse.unused_folders()) == 4


def test_rebuild_replaces_tables_and_exports(spark, tmp_path, target):
    for customer in ("old", "new"):
        source = str(tmp_path / customer)
        append_received_file(source, ORDERS, [order(customer, customer_id=customer)])
        append_received_file(source, ORDER_ITEMS, [item(customer, customer)])
        sales_build.sales_warehouse_rebuild(spark, source, target)
    export_files = Path(target, "sales", "vw_customer_kpis", "current").glob("*.csv")
    lines = [
        line for file in export_files for line in file.read_text().splitlines()[1:]
    ]
    assert [line.split(",")[0] for line in lines] == ["new"]

    append_received_file(
        source, ORDERS, [order("later", customer_id="not read again")], file_id=2
    )
    session = spark.newSession()
    exported_df = sales_build.sales_warehouse_rebuild(
        session, source, target, resume=True
    )
    assert [row.customer_id for row in exported_df.collect()] == ["new"]
    assert [row.order_id for row in session.table("vw_sales_analysis").collect()] == [
        "new"
    ]
