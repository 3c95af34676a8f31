"""Tests for base quality metrics and distances from per-language reference distributions."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from starwright.llm.divergence import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_references,
)
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import generate_text, table, with_conflicting_columns, words

BASE_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def create_corpus_df(spark, rows):
    return table(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in ("en", "de")
        for seed in range(40)
    ]
    # Roughly a third of the corpus consists of duplicates of one intentionally corrupted text.
    return build_language_references(
        create_corpus_df(spark, [*rows, *[("en", "buy $$$ " * 300)] * 30, ("en", None)])
    )


def test_base_metrics_match_brute_force(spark, references):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a b ",
        "É😀",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "#<",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    at_threshold = f"{generate_text(1, 45)} {generate_text(1, 5)}"
    texts += [
        None,
        "",
        *[at_threshold] * 2,
        "a " * 6,
        f"{generate_text(2, 30_000)}\n{generate_text(2, 9000)}",
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [("en", text) for text in texts]),
        "n_words",
        "words",
        "kept",
    )
    scored_df = apply_quality_rules(docs_df, references)
    rows = scored_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(
            row[name] for name in BASE_METRIC_COLUMNS
        ) == brute_force.compute_base_metrics(row.text)
        assert not (row.base_failed and row.kept) and row.words == "mine"
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hash", get_physical_plan(scored_df)
    )


def test_rejects_text_that_diverges_from_language_reference(spark, references):
    clean_words = words(99, 400)
    # The cases expected to be rejected are intentionally corrupted.
    cases = {
        ("en", " ".join(clean_words)): True,
        ("de", generate_text(98, 400, "de")): True,
        (None, generate_text(97, 400)): True,
        ("xx", generate_text(96, 400)): True,
        ("de", generate_text(95, 20)): True,
        ("de", " ".join(clean_words)): False,
        ("en", " ".join(clean_words).upper()): False,
        (None, " | ".join(clean_words)): False,
        ("en", " ".join(word for word in words(94, 900) if len(word) > 4)): False,
    }
    rows = apply_quality_rules(create_corpus_df(spark, cases), references).collect()
    assert {(row.lang, row.text): row.kept for row in rows} == cases
    for row in rows:
        assert (row.word_distance is None) == (
            row.lang in (None, "xx") or row.n_words == 20
        )


def test_jensen_shannon_distance_is_sqrt_of_base2_divergence(spark):
    pairs = [([2, 6], [1, 3]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert [*distances] == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_references_include_long_texts_and_long_words(spark):
    long_text = words(7, 3000, "de") * 10
    assert len(set(long_text)) < len(long_text) / 10
    rows = [("de", " ".join(long_text))] * 10
    rows += [
        ("en", generate_text(seed, 200).replace(" the ", " nevertheless "))
        for seed in range(10)
    ]
    refs_by_lang = {
        row.lang: row
        for row in build_language_references(create_corpus_df(spark, rows)).collect()
    }
    assert "nevertheless" in refs_by_lang["en"].common_words
    *counts, other_count = refs_by_lang["de"].word_counts
    assert [count / (sum(counts) + other_count) for count in counts] == pytest.approx(
        [
            long_text.count(word) / len(long_text)
            for word in refs_by_lang["de"].common_words
        ]
    )


def test_handles_empty_inputs(spark):
    empty_df = create_corpus_df(spark, [])
    empty_references_df = build_language_references(empty_df)
    assert apply_quality_rules(empty_df, empty_references_df).collect() == []
    assert (
        apply_quality_rules(
            create_corpus_df(spark, [("en", generate_text(1, 99))]), empty_references_df
        )
        .first()
        .kept
    )
