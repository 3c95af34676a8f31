"""End-to-end tests for the five pipeline stages, each run on the previous stage's output."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from starwright.llm import tasks
from tests.llm import brute_force
from tests.llm.corpus import (
    row_multiset,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(i, generate_text(i, 200)) for i in range(40)]
# The low-quality documents are intentionally corrupted, and the password is a fake test value.
LOW_QUALITY_DOCS = [(100 + i, " $$$ ".join(words(100 + i, 300))) for i in range(8)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[1][1]),
    (201, replace_words(CLEAN_DOCS[2][1], [50], "")),
    (None, CLEAN_DOCS[3][1]),
    CLEAN_DOCS[4],
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 100)} {BENCHMARK_ITEM}")]
DOCS_WITH_SECRETS = [(400, f"{generate_text(400, 100)} password=not-a-real-one")]
EDGE_CASE_DOCS = [(600, None), (601, ""), (602, generate_text(602, 20_000))]


def write_source(spark, source_dir: Path, rows: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, None, text and len(text) or None) for doc_id, text in rows
    ]
    docs_df = table(
        spark, doc_rows, doc_id="int64", text="string", lang="string", n_chars="int64"
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "kept", "row", "contaminated", "secrets", "n_tokens"
        ),
        "labels": table(
            spark, [(n, 1) for n in range(25)], doc_id="int64", quality="int32"
        ),
        "benchmark": table(
            spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + DOCS_WITH_SECRETS
        + EDGE_CASE_DOCS
    )
    source_dir, expected = write_source(spark, tmp_path, rows), Counter(rows)
    docs_df = original_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    redacted = [(400, f"{generate_text(400, 100)} password=<SECRET>")]
    expected_changes = [
        (LOW_QUALITY_DOCS, []),
        (DUPLICATE_DOCS, []),
        (CONTAMINATED_DOCS, []),
        (DOCS_WITH_SECRETS, redacted),
    ]
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df, expected = tasks.materialize_and_clean_shuffles(
            stage(spark, docs_df, source_dir)
        ), expected - Counter(removed)
        expected.update(added)
        assert row_multiset(docs_df, "doc_id", "text") == expected
        assert docs_df.dtypes == original_df.dtypes
    assert docs_df.filter(
        "n_chars != length(text) or concat(kept, row, secrets) != 'mineminemine'"
    ).isEmpty()

    reference = brute_force.build_tokenizer(brute_force.ranks())
    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, source_dir).collect()
    assert all(row.round_trips for row in tokenized_rows)
    assert {row.doc_id: row.token_ids for row in tokenized_rows} == {
        doc_id: reference.encode_ordinary(text or "") for doc_id, text in expected
    }


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_source(spark, tmp_path, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "round_trips"],
        [],
    )
