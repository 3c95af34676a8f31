"""Tests that jobs do not shuffle unnecessary rows or columns. All sales data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from starwright.campaign.catalog import Campaign
from starwright.operators import dedup, scoring
from starwright.operators.key_sets import KeySet
from starwright.plans import sales_build
from starwright.sales import queries as sales
from starwright.sales.catalog import Sales
from starwright.sales.feeds import ORDERS
from tests.comparison import get_physical_plan
from tests.rows import append_staging_rows, order


def plan_below_last_shuffle(plan: str) -> str:
    return plan.partition("Exchange")[2]


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        plans[Path(path).parent.name] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def test_fact_computes_revenue_after_shuffle_and_uses_zstd(
    spread_out, odd_source, target, written
):
    sales_build.build_from_staged(
        spread_out, odd_source, target, star_tables=["fact_sales"]
    )
    assert "net_revenue" in written["fact_sales"]
    assert "net_revenue" not in plan_below_last_shuffle(written["fact_sales"])
    file = next(Path(target, "sales", "fact_sales").rglob("*.parquet"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_mart_computes_revenue_after_joins(spread_out, odd_source):
    plan = get_physical_plan(sales.vw_sales_analysis(spread_out, odd_source))
    assert "gross_revenue" in plan and "gross_revenue" not in plan_below_last_shuffle(
        plan
    )


def test_slice_sales_filters_before_product_join(spread_out, odd_source):
    plan = get_physical_plan(sales.slice_sales(spread_out, odd_source))
    upstream_plan = plan.partition("Exchange hashpartitioning(hash(product_id")[2]
    assert re.search("Filter .*completed", upstream_plan)


def test_key_set_limits_prefix_length_to_bound_range_count(spark):
    keys = KeySet(spark.range(100_000, 120_000).selectExpr("string(id) as key"))
    assert keys._short_prefixes("string") == range(4)
    assert len(keys._cover) == 20


def test_build_for_merges_shuffles_staging_once(
    spread_out, odd_source, target, written
):
    warehouse = Sales.open_warehouse(spread_out, target)
    sales_build.build_missing(warehouse, odd_source, [ORDERS], [], for_merges=True)
    assert (
        "latest_orders" in warehouse
        and "".join(written.values()).count("Exchange") == 1
    )
    expected_df = Sales(spread_out, odd_source).clean_orders
    assert sorted(warehouse.read("clean_orders").collect()) == sorted(
        expected_df.collect()
    )
    rebuilt = sales_build.build_from_staged(
        spread_out, odd_source, target, [ORDERS], []
    )
    assert "latest_orders" not in rebuilt


def test_collated_deduplication_uses_one_shuffle(spread_out, odd_source):
    staged_df = Campaign(spread_out, odd_source).stg_contacts
    staged_df = staged_df.union(staged_df.withColumn("job", F.upper("job")))
    deduped_df = dedup.deduplicate_records(staged_df, collated=True)
    assert get_physical_plan(deduped_df).count("Exchange") == 1
    expected_df = dedup.deduplicate_collated(staged_df).select(*staged_df.columns)
    assert sorted(deduped_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_training_partition_size_is_bounded(spark, monkeypatch, target):
    original_fit, sizes = Pipeline.fit, []

    def spy_fit(pipeline: Pipeline, df: DataFrame):
        sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(pipeline, df)

    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    monkeypatch.setattr(scoring, "EXAMPLES_PER_TASK", 500)
    examples_df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "id % 5 = 0 as held_out", "int(id % 2) as label", "string(id % 3) as kind"
    )
    scoring.train(scoring.Examples(examples_df, "id", "label"), target)
    assert sum(sizes) == 4000 + 2 and max(sizes) < 600


def test_contact_numbering_shuffles_packed_columns(spread_out, odd_source, written):
    assert Campaign(spread_out, odd_source).clean_contacts.count()
    shuffles = re.findall("Exchange .*", "".join(written.values()))
    assert len(shuffles) == 2 and all(
        "_packed" in node and "job" not in node for node in shuffles
    )


def test_build_shuffles_only_records_with_duplicate_keys(
    spark, source, target, monkeypatch
):
    original_keep_first = dedup.keep_first
    shuffled_counts = []

    def spy_keep_first(df: DataFrame, *args) -> DataFrame:
        shuffled_counts.append(df.count())
        return original_keep_first(df, *args)

    monkeypatch.setattr(dedup, "keep_first", spy_keep_first)
    duplicates = [order(f" {i}", loaded=5, city="Later") for i in range(10)]
    append_staging_rows(
        source, ORDERS, [*(order(str(i)) for i in range(500)), *duplicates]
    )
    actual = sales_build.clean_orders(spark, source, target).collect()
    assert 20 <= sum(shuffled_counts) < 40
    assert sorted(actual) == sorted(Sales(spark, source).clean_orders.collect())
    assert sum(row.city == "Later" for row in actual) == 10


def test_deduplication_shuffles_packed_string_columns(spread_out, odd_source):
    subplan = plan_below_last_shuffle(
        get_physical_plan(Sales(spread_out, odd_source).clean_orders)
    )
    (limit_node,) = re.findall("WindowGroupLimit .*", subplan)
    assert "_packed" in limit_node and "email" not in limit_node


def test_star_schema_build_shuffles_packed_string_columns(
    spread_out, odd_source, target, written
):
    sales_build.build_from_staged(spread_out, odd_source, target)
    for name in ("fact_sales", "dim_customers", "dim_products"):
        assert "split(_packed" in written[name].partition("Exchange")[0]


def test_campaign_views_share_materialized_clean_contacts(spread_out, odd_source):
    calls_df, segments_df = Campaign(spread_out, odd_source).publish_views().values()
    assert set(segments_df.inputFiles()) == set(calls_df.inputFiles())
    expected_df = Campaign(spread_out, odd_source).vw_profile_kpis
    assert sorted(segments_df.collect()) == sorted(expected_df.collect())
