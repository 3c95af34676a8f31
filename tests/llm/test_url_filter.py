"""Test URL filtering with rules indexed in a sorted digest array."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import digest_array
from starwright.llm.queries import URL_RULES
from starwright.llm.url_filter import RuleIndex
from tests.llm import brute_force
from tests.llm.corpus import pages, table, with_conflicting_columns

RULES = [
    *URL_RULES,
    ("allow", "net", "/fr/"),
    ("block", "a.org", "/xy"),
    ("allow", "b.a.org", "/"),
    *(("block", f"site{i}.org", "") for i in range(200)),
]
INVALID_RULES = [
    (None, "org", "/"),
    ("block", None, "/"),
    ("block", "", ""),
    ("block", "or", "g"),
]


def build_rule_index(spark, rules: list[tuple], **options) -> RuleIndex:
    return RuleIndex.build(
        table(spark, rules, verdict="string", host="string", path="string"), **options
    )


@pytest.fixture(scope="module")
def index(spark) -> RuleIndex:
    return build_rule_index(
        spark, RULES + RULES[:3] + INVALID_RULES, entries_per_file=60
    )


@pytest.mark.parametrize("max_mapped_bytes", [1 << 20, 0])
def test_lookup_and_join_verdicts_match_brute_force(spark, index, max_mapped_bytes):
    hosts = "com WWW.Example.COM xexample.com m.example.com a.net net:80 b.a.org É.net .com".split()
    hosts += ["", *(f"www.site{i}.org" for i in range(0, 400, 9))]
    paths = [
        "",
        "/",
        "/en",
        "/en/a",
        "/EN/",
        "/fr/?a=/es/",
        "?x://b.net/es/",
        "#/en/",
        "/xyz",
        "/\n",
    ]
    rng = random.Random(1)
    urls = [f"https://{host}{path}" for host in hosts[:10] for path in paths]
    urls += [f"http://{host}{rng.choice(paths)}" for host in hosts]
    urls += [
        None,
        "",
        "example.com/en/",
        urls[0],
        "x://" + "a." * 20_000 + "net/es/" + "b" * 50_000,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(None, url, None) for url in urls]), "host", "rule", "string"
    )

    results = index.judge(pages_df, max_mapped_bytes=max_mapped_bytes).collect()
    assert len(results) == len(urls)
    for row in results:
        assert (row.host, row.path, row.rule, row.verdict) == brute_force.url_verdict(
            row.url, RULES
        )
        assert row.string == "mine"


def test_lookup_resolves_hash_collisions_by_comparing_strings():
    serialized = digest_array.serialize_entries(
        np.array([-5, 7, 7, 7]), [b"x", b"a", b"b", b"c"], np.arange(4)
    )
    lookup_keys = pa.array(["c", "stranger", "a", "x", "x"])
    actual = digest_array.DigestArray([serialized]).lookup(
        np.array([7, 7, 7, -5, 8]), lookup_keys
    )
    assert actual.tolist() == [3, digest_array.NOT_FOUND, 1, 0, digest_array.NOT_FOUND]


def test_empty_tables(spark, index):
    assert index.judge(pages(spark, [])).collect() == []
    row = (
        build_rule_index(spark, [])
        .judge(pages(spark, [(1, "http://a.com/", "")]), unlisted="block")
        .first()
    )
    assert (row.rule, row.verdict) == (None, "block")
