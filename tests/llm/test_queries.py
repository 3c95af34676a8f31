"""Test corpus queries on the sample tables against reference SQL or brute-force results."""

import hashlib
import html
import os
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starwright.llm import expected_sql, queries
from starwright.llm.__main__ import main
from tests.llm import brute_force


@pytest.fixture(scope="module")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def read_column_by_id(source: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(Path(source, f"{table}.parquet"))
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def collect_by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, expected_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, expected_sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, expected_sql.URL_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_written_results_match_reference_sql(spark, sample, target, query, sql):
    main([query.__name__, "--source", sample, "--output", target], spark)
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        actual = connection.read_parquet(f"{target}/*.parquet")
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert [*map(str, actual.types)] == [*map(str, expected.types)]
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())


def test_page_texts_match_article_content(spark, sample):
    def extract_article(markup: str) -> tuple[str, int]:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, paragraphs))
        return text, len(text)

    expected = {
        page_id: extract_article(markup)
        for page_id, markup in read_column_by_id(sample, "pages", "html").items()
    }
    assert collect_by_id(queries.page_texts(spark, sample).drop("url")) == expected


def test_token_digests_match_tiktoken(spark, sample):
    actual = collect_by_id(queries.token_round_trip(spark, sample))
    tokenizer = brute_force.build_tokenizer(brute_force.ranks())
    for doc_id, text in read_column_by_id(sample, "documents", "text").items():
        token_ids = tokenizer.encode_ordinary(text)
        assert actual[doc_id] == (
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text),
        )
