"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.campaign import queries as campaign
from starwright.campaign.catalog import Campaign
from starwright.campaign.kpis import EURIBOR
from starwright.campaign.star import INDICATORS
from starwright.operators import ranking
from starwright.operators.dimensions import get_latest_attributes
from starwright.operators.joins import skew_join
from starwright.operators.key_sets import KeySet
from starwright.quality import queries as quality
from starwright.sales import queries as sales
from starwright.sales.catalog import Sales
from starwright.sources.warehouse import TableLayout, Warehouse
from tests.comparison import get_physical_plan


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


def test_skew_join_splits_skewed_partition_when_regular_join_does_not(spread_out):
    spread_out.conf.set("spark.sql.shuffle.partitions", "16")
    spread_out.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    spread_out.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    fact_df = spread_out.range(0, 60_000, 1, 8).select(
        F.xxhash64("id").alias("id"), key.alias("key")
    )
    dim_df = get_latest_attributes(
        fact_df.withColumn("last", F.col("id")), "key", ["id"], ["last"]
    )

    def get_aggregation_plan(joined_df: DataFrame) -> str:
        return get_final_plan(joined_df.groupBy("key").agg(F.max("id"), F.max("last")))

    assert "skew=true" not in get_aggregation_plan(fact_df.join(dim_df, "key"))
    assert "skew=true" in get_aggregation_plan(skew_join(fact_df, dim_df, ["key"]))


def test_skew_join_warns_when_aqe_skew_handling_is_disabled(spread_out):
    spread_out.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    with pytest.warns(UserWarning, match="hot key"):
        skew_join(spread_out.range(1), spread_out.range(1), ["id"])


def test_duplicates_are_dropped_before_shuffle(spark, odd_source):
    pre_shuffle_plan = get_physical_plan(Sales(spark, odd_source).clean_orders).split(
        "Exchange"
    )[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_key_set_pushes_range_predicates_down_to_scan(spark, target):
    with Warehouse(spark, target).transaction("history") as txn:
        keys_df = spark.range(100_000, 400_000, numPartitions=1).selectExpr(
            "string(id) as key"
        )
        history_df = txn.replace("t", keys_df, layout=TableLayout(sort_by="key"))
    recent_keys_df = spark.range(399_000, 400_000, 2).selectExpr("string(id) as key")
    matched_df = KeySet(recent_keys_df).matching(history_df)
    assert len(matched_df.collect()) == 500
    assert "GreaterThanOrEqual(key,399" in get_physical_plan(matched_df)


def test_only_quartile_boundary_rows_are_sorted(spark, monkeypatch):
    original_with_positions = ranking._with_positions
    sorted_row_counts = []

    def spy_with_positions(sorted_df: DataFrame, counted):
        sorted_row_counts.append(sorted_df.count())
        return original_with_positions(sorted_df, counted)

    monkeypatch.setattr(ranking, "_with_positions", spy_with_positions)
    df = spark.range(1003).selectExpr(
        "id", "nullif(id % 143, 0) as value", "id % 5 as amount"
    )
    totals_df = ranking.aggregate_by_ntile(df, "value", "id", "tile", 4, "amount")
    ntile = F.ntile(4).over(
        Window.partitionBy(F.isnull("value")).orderBy("value", "id")
    )
    grouped = df.withColumn("tile", F.when(F.isnotnull("value"), ntile)).groupBy(
        "tile", "value"
    )
    assert set(totals_df.collect()) == set(
        grouped.agg(F.count("*"), F.sum("amount")).collect()
    )
    assert 0 < sum(sorted_row_counts) <= 3 * 7


@pytest.mark.parametrize("others", [(), ("edad", *INDICATORS)])
def test_quartile_boundary_filter_is_applied_before_shuffle(
    spread_out, odd_source, others
):
    calls_df = Campaign(spread_out, odd_source).calls_with(EURIBOR, *others)
    pre_shuffle_plan = get_physical_plan(
        calls_df.where(F.col(EURIBOR) == 1)
    ).rpartition("Exchange")[2]
    assert re.search(r"- Filter .*euribor3m", pre_shuffle_plan)


def test_view_scans_each_staging_table_once(spread_out, odd_source):
    final_plan = get_final_plan(sales.vw_sales_analysis(spread_out, odd_source))
    assert final_plan.count("FileScan") == 2
    assert "Broadcast" not in final_plan


@pytest.mark.parametrize(
    ("query", "joins"),
    [
        (sales.report_sales_cards, 1),
        (sales.report_revenue_by_segment, 2),
        # Building the product dimension requires an additional join.
        (sales.report_category_month_matrix, 3),
        (sales.sales_measures_cube, 4),
        (campaign.kpi_top_profiles, 0),
    ],
)
def test_reports_join_only_required_dimensions(spread_out, odd_source, query, joins):
    assert get_physical_plan(query(spread_out, odd_source)).count("Join") == joins


@pytest.mark.parametrize(
    "query",
    [
        sales.report_customer_value,
        sales.slice_sales,
        sales.daily_revenue_anomalies,
        campaign.fact_contacts,
        campaign.kpi_euribor_quartiles,
        quality.qa_primary_keys,
        quality.qa_rows_lost_in_joins,
        quality.dedup_contacts_collated,
    ],
)
def test_large_table_plans_avoid_unscalable_operators(spread_out, odd_source, query):
    unscalable_pattern = "SinglePartition|Broadcast|CartesianProduct|Python|Pandas"
    assert not re.findall(
        unscalable_pattern, get_physical_plan(query(spread_out, odd_source))
    )
