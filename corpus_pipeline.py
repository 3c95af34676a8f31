"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes a Spark session, the previous stage's output and the source directory, which also
contains the `labels` and `benchmark` tables. All stages except the last preserve the input columns
and pass extra columns through unchanged, regardless of name. Every stage accepts empty input, and
texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import (
    bpe,
    decontamination,
    importance,
    near_duplicates,
    secret_scan,
    tasks,
)
from starwright.llm.queries import read_table
from starwright.runtime import scratch
from starwright.runtime.session import build_session


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid collisions with operator outputs."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled high quality.

    Null and empty texts provide no quality signal and are kept. If no document is labelled high
    quality, all are kept. Duplicate rows are either all kept or all dropped.
    """
    model = importance.fit_importance_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        importance.resample(_wrap_rows_in_struct(docs), model)
        .filter("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (similarity threshold 0.8).

    Duplicate rows are reduced to one, and null IDs sort last. Texts with no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_docs = decontamination.mark_contamination(
        _wrap_rows_in_struct(docs), benchmark
    )
    return flagged_docs.filter("not contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`, if present, for redacted rows.

    All rows are kept, including duplicates. Rows with no secrets or no text are unchanged.
    """
    redacted_text = F.col("redacted_text")
    redacted_row = F.col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    return (
        secret_scan.scan_secrets(_wrap_rows_in_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (`doc_id`, `n_tokens`, `token_ids`, `round_trips`) per row, including duplicates.

    `round_trips` is true if the token IDs decode to the original text. Null is treated as empty.
    """
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "text")))
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("select_by_quality", select_by_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("redact_secrets", redact_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch.create_temp_folder(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = tasks.materialize_and_clean_shuffles(
                stage(spark, docs, sf_dir), temp_dir
            )
        return tasks.materialize_and_clean_shuffles(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--source", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)
