"""Run a corpus query over a source directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starwright.llm import queries
from starwright.runtime.session import build_session

QUERIES = (
    queries.archive_round_trip,
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_rules,
    queries.quality_sample,
    queries.near_duplicate_groups,
    queries.passage_dedup,
    queries.benchmark_overlap,
    queries.secret_spans,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query given in `argv`, reusing the `spark` session if provided."""
    parser = argparse.ArgumentParser(prog="starwright.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = commands.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--source", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
