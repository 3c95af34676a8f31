"""Command-line interface to build and update warehouses, and run any query or job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from starwright.campaign import queries as campaign_queries
from starwright.campaign.catalog import Campaign
from starwright.operators.frames import row_counts
from starwright.plans import (
    campaign_append,
    campaign_build,
    dashboard,
    models,
    publishing,
    recovery,
    sales_build,
    sales_merge,
    self_service,
    staging,
)
from starwright.plans.layers import run_layers, get_incomplete_layer
from starwright.quality import audits
from starwright.quality import queries as quality_queries
from starwright.runtime.parallel import parallel_map
from starwright.runtime.session import build_session
from starwright.sales import queries as sales_queries
from starwright.sales.catalog import Sales
from starwright.settings import FACT_PERIODS, Settings
from starwright.streaming import campaign as campaign_streams
from starwright.streaming import sales as sales_streams
from starwright.streaming import staging as staging_streams
from starwright.streaming.runner import TriggerConfig

SUBJECTS = {subject.subject: subject for subject in (Sales, Campaign)}
_JOB_MODULES = (
    sales_queries,
    campaign_queries,
    quality_queries,
    audits,
    staging,
    sales_build,
    campaign_build,
    sales_merge,
    campaign_append,
    recovery,
    dashboard,
    self_service,
    models,
    staging_streams,
    sales_streams,
    campaign_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only `spark` and `source`, keyed by name."""

    def get_required_params(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [param.name for param in parameters if param.default is param.empty]

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and get_required_params(function) == ["spark", "source"]
    }


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    subject = SUBJECTS[args.subject]
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    overrides = {name: value for name, value in overrides.items() if value is not None}
    warehouse = subject.open_warehouse(spark, args.target)
    settings = replace(warehouse.settings, **overrides) if overrides else None
    layers = recovery.LAYER_BUILDERS[subject](
        args.source, args.already_staged, settings
    )
    _print_json(run_layers(warehouse, layers, args.resume))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    subject = SUBJECTS[args.subject]
    changes = dashboard.ADD_FILES[subject](
        subject.open_warehouse(spark, args.target), args.source
    )
    _print_json(row_counts(changes).first().asDict())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_json(dashboard.refresh(dashboard.open_both(spark, args.target), args.source))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    subject = SUBJECTS[args.subject]
    *_, marts = recovery.LAYER_BUILDERS[subject](args.target)
    _print_json(publishing.export(subject.open_warehouse(spark, args.target), marts))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = SUBJECTS[args.subject].open_warehouse(spark, args.target)
    tables = args.table or [
        name for name, table in warehouse.tables.items() if table.change_sets
    ]
    with warehouse.transaction("compact") as txn:
        parallel_map(spark, tables, txn.compact)
    _print_json({"compacted": tables})


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    status = {}
    for name, subject in SUBJECTS.items():
        warehouse = subject.open_warehouse(spark, args.target)
        status[name] = {
            "stopped_in": get_incomplete_layer(warehouse),
            "tables": sorted(warehouse.tables),
            "uncompacted_writes": {
                name: write_count
                for name, table in sorted(warehouse.tables.items())
                if (write_count := len(table.change_sets) + len(table.appends))
            },
            "outputs": {
                output: warehouse.output(output) for output in sorted(warehouse.outputs)
            },
            "unused_folders": warehouse.unused_folders(),
            **warehouse.notes,
        }
    _print_json(status)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs().get(args.name)
    if job is None:
        raise SystemExit(
            f"no job is named {args.name}; 'starwright list' shows them all"
        )
    slicers = {}
    for column, _, value in (slicer.partition("=") for slicer in args.slicer):
        slicers.setdefault(column, []).append(None if value == r"\N" else value)
    trigger = TriggerConfig(args.every) if args.every else None
    cli_options = {
        "target": args.target,
        "by": args.by,
        "slicers": slicers,
        "pace": trigger,
    }
    cli_options["table"] = args.table
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    _write_or_show(job(spark, args.source, **options), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(self_service.answer(spark, args.source, args.statement), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _print_json(report: dict) -> None:
    print(json.dumps(report, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    subject, source, target, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    subject.add_argument("subject", choices=SUBJECTS)
    source.add_argument(
        "--source", required=True, help="folder of files, staging or a warehouse"
    )
    target.add_argument("--target", required=True, help="folder of the warehouses")
    result.add_argument("--output", help="new folder for the whole result, as Parquet")
    result.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="starwright", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable | None, summary: str, *parents):
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    build = add_command("build", _build, "rebuild a warehouse", subject, source, target)
    build.add_argument(
        "--already-staged", action="store_true", help="start from staging tables"
    )
    build.add_argument(
        "--resume", action="store_true", help="keep the last run's finished layers"
    )
    build.add_argument(
        "--void-statuses",
        nargs="+",
        type=str.lower,
        help="order statuses that void a sale",
    )
    build.add_argument(
        "--collated",
        action=argparse.BooleanOptionalAction,
        help="tell records apart without regard to case, accents or trailing spaces",
    )
    build.add_argument(
        "--fact-period", choices=FACT_PERIODS, help="partitions of the sales fact"
    )
    add_command(
        "merge", _merge, "add new files to a warehouse", subject, source, target
    )
    add_command(
        "refresh",
        _refresh,
        "add new files to both warehouses, and export",
        source,
        target,
    )
    add_command(
        "export", _export, "export a warehouse's views and KPIs afresh", subject, target
    )
    compact = add_command(
        "compact", _compact, "fold changes in, for faster reads", subject, target
    )
    compact.add_argument(
        "--table", action="append", help="default: all that have been merged into"
    )
    add_command(
        "status", _status, "show what is stored and where a build stopped", target
    )
    add_command(
        "sql", _sql, "run SQL over the four views", source, result
    ).add_argument("statement")
    add_command("list", None, "list the queries and jobs that 'run' accepts")
    run = add_command("run", _run, "run a query, job or stream", source, result)
    run.add_argument("name")
    run.add_argument(
        "--target", help="where a job stores its tables; a scratch folder if omitted"
    )
    run.add_argument("--by", action="append", metavar="COLUMN", help="group a measure")
    run.add_argument(
        "--slicer",
        action="append",
        default=[],
        metavar="COLUMN=VALUE",
        help=r"\N selects nulls",
    )
    run.add_argument("--table", help="the staging table to preview")
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command given in `argv`, reusing the `spark` session if provided."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in discover_jobs().items():
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    args.action(spark or build_session(), args)
