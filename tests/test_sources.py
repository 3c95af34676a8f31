"""Tests for reading delimited files, storing tables and exporting CSV."""

import os
from collections import Counter
from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.campaign.feeds import CONTACTS
from starwright.plans.staging import load_order_items_csv
from starwright.quality.queries import qa_rejected_lines
from starwright.runtime import files, scratch
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDER_ITEMS
from starwright.sources import delimited
from starwright.sources.warehouse import TableLayout, Warehouse
from tests.odd_rows import TEXTS
from tests.rows import (
    FEEDS,
    append_archived_lines,
    to_delimited_line,
    nightly_load_time,
    table,
)


def parse_lines(spark, feed, lines: list[str]) -> Counter:
    schema = "line_no bigint, received_at timestamp_ntz, line_text string"
    lines_df = table(spark, schema, [(2, nightly_load_time(0), line) for line in lines])
    parsed_df = delimited.staged_rows(delimited.classify_lines(lines_df, feed), feed)
    return Counter(tuple(row) for row in parsed_df.drop("loaded_at").collect())


def test_fields_map_to_columns_by_position(spark):
    cases = {
        '1,"a,b","say ""hi""",,\\N,"\\N",""\r': (
            "1",
            "a,b",
            'say "hi"',
            "",
            None,
            None,
            "",
        ),
        ' "2", a""b ,c\\,\\n': (' "2"', ' a""b ', "c\\", "\\n", None, None, None),
        "1,2,3,4,5,6,7,8,9": tuple("1234567"),
        "3,\r\r": ("3", "\r", None, None, None, None, None),
    }
    assert parse_lines(spark, ORDER_ITEMS, [*cases]) == Counter(cases.values())


def test_blank_lines_and_malformed_quoting_produce_no_rows(spark):
    # Intentionally malformed input.
    lines = [
        "",
        "  \r",
        '"open',
        '1,"a"b',
        '1,"a" ,2',
        '1,"a""',
        '1,2,3,4,5,6,7,"beyond the last',
    ]
    assert not parse_lines(spark, ORDER_ITEMS, lines)


def test_long_line_is_parsed_without_truncation(spark):
    name = 'a,"' * 100_000
    row = dict.fromkeys(ORDER_ITEMS.columns, "1") | {"product_name": name}
    line = to_delimited_line(ORDER_ITEMS, row) + ',"x"' * 50_000
    assert parse_lines(spark, ORDER_ITEMS, [line]) == Counter([tuple(row.values())])


FIELDS = st.none() | st.text('a é;,"\\\r\t', max_size=5)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.tuples(*[FIELDS] * 21), min_size=3, max_size=8))
def test_delimited_lines_round_trip(spark, rows):
    lines = [
        to_delimited_line(CONTACTS, dict(zip(CONTACTS.columns, row))) for row in rows
    ]
    assert parse_lines(spark, CONTACTS, lines) == Counter(rows)


def test_csv_load_sets_loaded_at_and_overwrites_staging(spark, source, target):
    input_dir = Path(ORDER_ITEMS.files_path(source))
    input_dir.mkdir(parents=True)
    body = "".join(f'{n},1,3,"Décor, large",c,1,2\r\n' for n in range(3000))
    # The second file is intentionally malformed.
    contents = {
        "big.csv": "\ufeffany,header\r\n" + body,
        "odd.csv": 'h\n\n#9,"open\n#8,a\rb\nh',
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())
        os.utime(
            input_dir / name, (0, nightly_load_time(0).replace(tzinfo=UTC).timestamp())
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")

    rows = load_order_items_csv(session, source, target).collect()
    expected = [(str(n), "1", "3", "Décor, large", "c", "1", "2") for n in range(3000)]
    expected += [("#8", "a\rb", *[None] * 5), ("h", *[None] * 6)]
    assert Counter(map(tuple, rows)) == Counter(
        (*row, nightly_load_time(0)) for row in expected
    )

    reloaded_df = load_order_items_csv(
        session, source, target, loaded_at=datetime(2025, 1, 2)
    )
    assert reloaded_df.groupBy("loaded_at").count().collect() == [
        (datetime(2025, 1, 2), 3002)
    ]
    report = Sales.open_warehouse(spark, target).notes["finished"]["staging"]
    assert report == {"stg_order_items": {"staged_rows": 3002, "rejected_lines": 1}}


def test_raw_files_and_archive_produce_identical_lines(spark, tmp_path):
    # Intentionally malformed input: control characters, noncharacters and invalid quoting.
    edge_case_chars = 'a ,"\\\r#\x00\t\ufdd0\ufdd2'
    contents = {
        "split over tasks.csv": [
            "header",
            *map("".join, product(edge_case_chars, repeat=3)),
        ],
        "blank first line.csv": ["", "A1,7", "A2,7"],
        "2024/week=1/nested.csv": ["h", "h", "", "\t"],
        "only a header.csv": ["h"],
    }
    raw_dir = str(tmp_path / "loose")
    archive_dir = str(tmp_path / "archive")
    for file_id, (name, lines) in enumerate(contents.items()):
        file = Path(ORDER_ITEMS.files_path(raw_dir), name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("\n".join(lines).encode())
        rows = [
            (file_id, line_no, nightly_load_time(0), line)
            for line_no, line in enumerate(lines, 1)
        ]
        append_archived_lines(archive_dir, ORDER_ITEMS, rows)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")

    def collect_outcomes(source: str) -> Counter:
        lines_df = delimited.read_received_lines(session, source, ORDER_ITEMS)
        classified_df = delimited.classify_lines(lines_df, ORDER_ITEMS)
        return Counter(
            classified_df.select("line_no", "line_text", "outcome").collect()
        )

    assert collect_outcomes(raw_dir) == collect_outcomes(archive_dir)


def test_hidden_files_are_reported(spark, source, target):
    input_dir = Path(ORDER_ITEMS.files_path(source))
    (input_dir / "late").mkdir(parents=True)
    (input_dir / "_SUCCESS").touch()
    for name in ("a.csv", "_z.csv", "late/.y.csv"):
        (input_dir / name).write_text("header\n1,1\n")
    assert load_order_items_csv(spark, source, target).count() == 1
    report = Sales.open_warehouse(spark, target).notes["finished"]["staging"][
        "stg_order_items"
    ]
    assert [Path(path).name for path in report["unread_files"]] == ["_z.csv", ".y.csv"]


def test_rejected_line_includes_file_name_and_line_number(spark, source):
    for feed in FEEDS:
        Path(feed.files_path(source)).mkdir(parents=True)
    # The third line is intentionally malformed.
    Path(ORDER_ITEMS.files_path(source), "monday.csv").write_text(
        '"header\n1,1\n2,"open\n'
    )
    (line,) = qa_rejected_lines(spark, source).collect()
    assert (Path(line.file_name).name, line.line_no, line.line_text) == (
        "monday.csv",
        3,
        '2,"open',
    )


def read_sorted_rows(spark, target: str, name: str = "t") -> list[tuple]:
    return sorted(map(tuple, Warehouse(spark, target).read(name).collect()))


def test_failed_write_leaves_all_tables_unchanged(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.transaction("first") as txn:
        txn.replace("t", spark.range(2))
    failing_df = spark.range(0, 80, 1, 8).filter(
        F.assert_true(F.col("id") < 79).isNull()
    )
    with pytest.raises(Exception, match="is not true"), warehouse.transaction(
        "second"
    ) as txn:
        txn.replace("other", spark.range(1))
        txn.append("t", spark.range(5, 6))
        txn.replace("t", failing_df)
    assert read_sorted_rows(spark, target) == [(0,), (1,)]
    assert "other" not in Warehouse(spark, target)

    with warehouse.transaction("third") as txn:
        txn.append("t", spark.range(9, 10))
    assert read_sorted_rows(spark, target) == [(0,), (1,), (9,)]


def test_change_sets_apply_in_order_and_are_compacted_on_request(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.transaction("base") as txn:
        txn.replace("t", table(spark, "k int, v string", [(1, "a"), (2, "b")]))
    steps = [
        ([("delete", 1, "a"), ("insert", 3, "c")], [(2, "b"), (3, "c")]),
        ([("insert", 1, "back"), ("delete", 3, "c")], [(1, "back"), (2, "b")]),
        ([("update", 2, None)], [(1, "back"), (2, None)]),
    ]
    for changes, expected in steps:
        with warehouse.transaction("merge") as txn:
            txn.merge("t", table(spark, "change string, k int, v string", changes), "k")
        assert read_sorted_rows(spark, target) == expected
    assert len(warehouse.tables["t"].change_sets) == 3
    with warehouse.transaction("compact") as txn:
        txn.compact("t")
    assert not warehouse.tables["t"].change_sets
    assert read_sorted_rows(spark, target) == expected


def test_compaction_rewrites_only_changed_partitions(spark, target):
    warehouse = Warehouse(spark, target)
    rows = [(1, "a"), (2, "b"), (3, "c"), (4, "c")]
    with warehouse.transaction("base") as txn:
        txn.replace(
            "t", table(spark, "k int, v string", rows), layout=TableLayout("k", "v")
        )
    base = warehouse.tables["t"].base
    steps = [
        (("update", 1, "b"), [(1, "b"), (2, "b"), (3, "c"), (4, "c")]),
        (("delete", 2, "b"), [(1, "b"), (3, "c"), (4, "c")]),
    ]
    for change, expected in steps:
        with warehouse.transaction("merge and compact") as txn:
            txn.merge(
                "t", table(spark, "change string, k int, v string", [change]), "k"
            )
            txn.compact("t")
        assert read_sorted_rows(spark, target) == expected
        assert (warehouse.tables["t"].base, {*warehouse.tables["t"].compacted}) == (
            base,
            {"a", "b"},
        )


def test_warehouse_loads_latest_commit_and_rejects_stale_writer(spark, target):
    warehouse = Warehouse(spark, target)
    stale_warehouse = Warehouse(spark, target)
    with warehouse.transaction("table") as txn:
        txn.replace("t", spark.range(1))
    for step in range(10):
        with warehouse.transaction("note") as txn:
            txn.notes["step"] = step
        assert Warehouse(spark, target).notes == {"step": step}
    with pytest.raises(FileExistsError), stale_warehouse.transaction("late") as txn:
        txn.replace("t", spark.range(5, 6))
    assert read_sorted_rows(spark, target) == [(0,)]


def test_transaction_cleans_up_temporary_files(spark, target):
    with Warehouse(spark, target).transaction("step") as txn:
        materialized_df = txn.hold(spark.range(1))
        txn.replace("t", materialized_df)
        assert files.exists(spark, materialized_df.inputFiles()[0])
    assert not files.exists(spark, materialized_df.inputFiles()[0])
    assert read_sorted_rows(spark, target) == [(0,)]


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///c"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session({}))
