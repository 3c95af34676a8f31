"""Test generic operators against brute-force results on multi-partition and skewed data."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators import constraints, dedup, sketches
from starwright.operators import key_sets
from starwright.operators.changes import diff_snapshots, get_affected_values
from starwright.operators.components import find_connected_components
from starwright.operators.constraints import ConstraintViolation, KeyCheck
from starwright.operators.dimensions import JunkDimension, get_latest_attributes
from starwright.operators.joins import skew_join
from starwright.operators.ranking import (
    assign_ntiles,
    add_row_numbers,
    top_n_by_dense_rank,
)
from starwright.sales.feeds import ORDERS
from tests.rows import order, create_staging_df, table


def row_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_deduplication_keeps_latest_load_and_breaks_ties_lexicographically(spread_out):
    orders = [
        order(" 1", loaded=2, city="b"),
        order("1 ", loaded=2, city=" z"),
        order("1", loaded=1, city=None),
        order("2", loaded=1, city=""),
        order("2", loaded=1, city=None),
        order("01", city="other key"),
        order("  "),
        order(None),
    ]
    df = create_staging_df(spread_out, ORDERS, orders * 2)
    expected = Counter([("1", " z"), ("2", None), ("01", "other key")])
    assert (
        row_multiset(
            dedup.deduplicate_latest(df, "order_id").select("order_id", "city")
        )
        == expected
    )
    grouped = dedup.drop_blank_keys(df, "order_id").groupBy("order_id")
    assert (
        row_multiset(grouped.agg(dedup.latest_record_agg(ORDERS.columns[1:])["city"]))
        == expected
    )


def test_row_numbers_are_contiguous_across_range_partitions(spread_out):
    df = spread_out.range(3000).select(
        (F.col("id") % 3 * F.hash("id")).alias("value"), "id"
    )
    expected = F.row_number().over(Window.orderBy("value", "id")) + 50
    numbered_df = add_row_numbers(df.orderBy("value", "id"), "n", after=50)
    assert row_multiset(numbered_df) == row_multiset(df.select(expected, "value", "id"))


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 4), (3, 4), (11, 4), (2003, 4), (500, 7)]
)
def test_assign_ntiles_matches_window_ntile_on_skewed_data(spread_out, count, tiles):
    value = F.when(F.col("id") % 2 == 0, 20).when(
        F.col("id") % 11 != 5, F.col("id") % 37
    )
    df = spread_out.range(count).select(
        F.xxhash64("id").alias("id"), value.alias("value")
    )
    ntile = F.ntile(tiles).over(
        Window.partitionBy(F.isnull("value")).orderBy("value", "id")
    )
    expected_df = df.select("id", F.when(F.isnotnull("value"), ntile))
    assert row_multiset(
        assign_ntiles(df, "value", "id", "tile", tiles, keep=["id"])
    ) == row_multiset(expected_df)


def test_top_n_by_dense_rank_keeps_ties_and_null_group(spread_out):
    rows = [(group, units) for group in ("a", None) for units in (9, 9, 8, 7, 7, 1)]
    df = table(spread_out, "g string, units int", rows)
    ranked = [(9, 1), (9, 1), (8, 2), (7, 3), (7, 3)]
    expected = Counter((group, *pair) for group in ("a", None) for pair in ranked)
    assert (
        row_multiset(top_n_by_dense_rank(df, "units", "rank", 3, by=["g"])) == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_regular_join(spark, how, nulls_match):
    keys = [("a", None), (None, "a"), ("a", "b"), ("a", ""), (None, None)]
    left = table(
        spark,
        "j string, k string, x int",
        [(*key, n) for n, key in enumerate(keys * 2)],
    )
    right = table(spark, "j string, k string, y int", [(*key, 9) for key in keys[::2]])
    join_conditions = [left[name].eqNullSafe(right[name]) for name in "jk"]
    if not nulls_match:
        join_conditions = [left[name] == right[name] for name in "jk"]
    expected_df = left.join(right, join_conditions, how).drop(right.j, right.k)
    assert row_multiset(
        skew_join(left, right, ["j", "k"], how, nulls_match)
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("broadcast_bytes", [0, key_sets.MAX_BROADCAST_BYTES])
def test_key_set_returns_exactly_the_matching_rows(
    spread_out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", broadcast_bytes)
    key = "case id when 0 then null when 7 then '' when 14 then 'é😀' else string(id % 3500) end"
    df = spread_out.range(7000).selectExpr("id", f"{key} as key")
    matched_df = key_sets.KeySet(df.filter("id % 7 = 0").select("key")).matching(df)
    assert sorted(row.id for row in matched_df.collect()) == list(range(7, 7000, 7))
    assert key_sets.KeySet(df.filter("id = 0").select("key")).matching(df).isEmpty()


def test_dimension_additions_preserve_existing_surrogate_keys(spark):
    dimension = JunkDimension("id", ("a", "b"), sort_first=("b",))
    schema = "a string, b int"
    dim_df = dimension.build(
        table(spark, schema, [("x", 10), ("y", 9), ("x", 10), (None, 9)])
    )
    assert sorted(dim_df.collect()) == [(1, None, 9), (2, "y", 9), (3, "x", 10)]
    incoming_df = table(spark, schema, [(None, 9), ("", 9), ("x", None), ("", 9)])
    assert sorted(dimension.additions(dim_df, incoming_df).collect()) == [
        (4, "x", None),
        (5, "", 9),
    ]


def test_collated_deduplication_keeps_latest_key_spelling(spark):
    df = create_staging_df(
        spark, ORDERS, [order("É1"), order("e1 ", loaded=1), order("e2")]
    )
    trimmed_keys = Counter([("e1",), ("e2",)])
    assert (
        row_multiset(
            dedup.deduplicate_latest(df, "order_id", collated=True).select("order_id")
        )
        == trimmed_keys
    )
    raw_keys = Counter([("e1 ",), ("e2",)])
    assert (
        row_multiset(dedup.deduplicate_records(df, collated=True).select("order_id"))
        == raw_keys
    )
    assert (
        row_multiset(
            get_latest_attributes(df, "order_id", ["loaded_at"], [], collated=True)
        )
        == raw_keys
    )


def test_collated_dimension_maps_spelling_variants_to_one_surrogate_key(spark):
    dimension = JunkDimension("id", ("job", "age"), collated=True)
    schema = "job string, age int"
    df = table(spark, schema, [("café", 9), ("CAFE ", 9), ("Zoo", 9), ("cafe", 10)])
    dim_df = dimension.build(df)
    assert sorted(dim_df.collect()) == [
        (1, "CAFE ", 9),
        (2, "CAFE ", 10),
        (3, "Zoo", 9),
    ]
    assert row_multiset(dimension.look_up(df, dim_df)) == Counter(
        [(1,), (1,), (2,), (3,)]
    )
    incoming_df = table(spark, schema, [("zoo", 9), ("Bár", 9), ("bar", 9)])
    assert dimension.additions(dim_df, incoming_df).collect() == [(4, "Bár", 9)]


def test_diff_snapshots_distinguishes_null_from_empty_and_skips_unchanged_rows(spark):
    before_df = table(spark, "k int, v string", [(1, None), (2, None), (3, "gone")])
    after_df = table(spark, "k int, v string", [(1, None), (2, ""), (4, "new")])
    changes_df = diff_snapshots(before_df, after_df, "k")
    expected = Counter([("update", 2, ""), ("delete", 3, "gone"), ("insert", 4, "new")])
    assert row_multiset(changes_df.drop("previous")) == expected
    assert {row.v for row in get_affected_values(changes_df, "v").collect()} == {
        None,
        "",
        "gone",
        "new",
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(5)
    nodes = [f"{number:03d}" for number in range(400)]
    rng.shuffle(nodes)
    chain = nodes[:150]
    hub = nodes[150:300]
    ring = nodes[300:303]
    isolated = nodes[303:]
    edges = [
        (node, f"link {n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [(node, "hub") for node in hub * 2]
    edges += [
        (node, f"ring {(n + step) % 3}")
        for n, node in enumerate(ring)
        for step in (0, 1)
    ]
    edges += [(node, value) for node in isolated for value in (node, None)]
    expected = {
        node: min(group) for group in (chain, hub, ring) for node in sorted(group)[1:]
    }
    components_df = find_connected_components(
        table(spark, "m string, v string", edges), "m", "v"
    )
    assert row_multiset(components_df) == Counter(expected.items())


def test_key_violations_are_counted_and_raised(spark):
    parent = table(spark, "p int", [[1], [2]])
    child = table(spark, "c int, p int", [(1, 1), (1, None), (None, 3), (4, 3), (5, 8)])
    report_df = constraints.foreign_key_report(child, {"p": parent})
    assert report_df.collect() == [("p", 5, 1, 3, 2)]
    checks = {
        "child": KeyCheck(child, "c", {"p": parent}),
        "parent": KeyCheck(parent, "p", {}),
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        constraints.enforce_keys(checks)
    assert str(exc_info.value).split("; ") == [
        "3 rows break foreign key child.p",
        "3 rows break primary key child.c",
    ]
    with pytest.raises(ConstraintViolation, match="runs from 1 to 3 over 2 rows"):
        constraints.enforce_gapless(table(spark, "id int", [[1], [3]]), "id")


def test_heavy_hitters_are_exact_when_keys_outnumber_buckets(spark):
    tail_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("k"), F.lit(1).alias("w")
    )
    weights = [("", 38_001), ("at", 600), ("at", 400), ("below", 999)]
    heavy_df = table(spark, "k string, w int", weights)
    result_df = sketches.heavy_hitters(
        tail_df.union(heavy_df), "k", "w", Decimal("0.01")
    )
    assert row_multiset(result_df) == Counter(
        [("", 38_001, 100_000), ("at", 1000, 100_000)]
    )


def test_percentiles_preserve_values_beyond_double_precision(spark):
    large = Decimal("214748364678525163.53")
    df = table(
        spark, "g int, v decimal(38,2)", [(1, Decimal("0.10")), (1, large), (1, large)]
    )
    result_df = sketches.observed_percentiles(
        df, ["g"], "v", {"low": 0.1, "high": 0.9}, 100
    )
    assert result_df.collect() == [(1, 3, Decimal("0.10"), large)]
