"""Tests for importance weights and Gumbel top-k sampling."""

import math
import os
from pathlib import Path

from pyspark.sql import functions as F

from starwright.llm.importance import GumbelCut, fit_importance_model, resample
from starwright.llm.queries import read_table
from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def test_predicts_held_out_labels(spark):
    source_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs_df = read_table(spark, source_dir, "documents")
    labels_df = read_table(spark, source_dir, "labels")
    sample_df = resample(
        docs_df, fit_importance_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    confusion_matrix = row_multiset(
        sample_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_samples_k_rows_in_proportion_to_weight(spark):
    log_weight = F.when(F.col("id") % 2 == 0, math.log(3)).otherwise(0.0)
    weighted_df = spark.range(100_000).select(
        F.col("id").alias("doc_id"), log_weight.alias("log_weight")
    )
    cutoff = GumbelCut.draw(weighted_df, 2000)
    sample_counts = row_multiset(cutoff.mark(weighted_df).filter("kept"), "log_weight")
    assert sample_counts.total() == 2000
    assert 440 < sample_counts[0.0,] < 570
    assert GumbelCut.draw(weighted_df.repartition(3), 2000) == cutoff


def test_edge_case_rows_have_defined_weights(spark):
    rows = [(i, generate_text(i, 300)) for i in range(60)]
    # Intentionally corrupted test data.
    low_quality = [(100 + i, " ### ".join(words(i, 300))) for i in range(10)]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, generate_text(70, 300)),
        (202, generate_text(71, 30_000)),
        rows[0],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + low_quality + edge_cases),
        "kept",
        "is_target",
        "log_weight",
    )
    labels_df = labels(
        spark, [(None, 1), (100, None), (0, 1), *((i, 1) for i in range(30))]
    )

    result = resample(docs_df, fit_importance_model(docs_df, labels_df)).collect()
    assert len(result) == len(rows + low_quality + edge_cases)
    assert {row.doc_id for row in result if not row.kept} == dict(low_quality).keys()
    assert {row.log_weight for row in result if not row.text} == {0}
    assert len({row.gumbel_key for row in result if row.doc_id == 0}) == 1


def test_empty_target_keeps_all_rows_and_empty_corpus_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b")])
    empty_df = create_documents_df(spark, [])
    assert row_multiset(
        resample(docs_df, fit_importance_model(docs_df, labels(spark, []))), "kept"
    ) == {(True,): 2}
    assert (
        resample(
            empty_df, fit_importance_model(empty_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
