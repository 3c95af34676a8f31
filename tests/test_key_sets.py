"""Tests for the broadcast prefilter used to look up large key sets."""

import re

import pytest

from starwright.operators import key_sets
from tests.comparison import get_physical_plan


def test_large_key_set_broadcasts_only_prefilter(spread_out):
    df = spread_out.range(8000).selectExpr("id", "rpad(string(id), 2500, '.') as key")
    key_set = key_sets.KeySet(df.filter("id % 4 = 0").select("key"))
    matched_df = key_set.matching(df).select("id")
    (broadcast,) = re.findall("BroadcastExchange .*", get_physical_plan(matched_df))
    assert "string" not in broadcast
    assert sorted(row.id for row in matched_df.collect()) == [*range(0, 8000, 4)]
    assert key_set._sieved(df).count() < 2300


@pytest.mark.parametrize("key", ["string(id)", "int(id)"])
def test_saturated_prefilter_does_not_change_results(spark, monkeypatch, key):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_sets, "MAX_SIEVE_ROWS", 2)
    df = spark.range(3000).selectExpr("id", f"{key} as key")
    matched_df = key_sets.KeySet(df.filter("id % 3 = 0").select("key")).matching(df)
    assert sorted(row.id for row in matched_df.collect()) == [*range(0, 3000, 3)]
