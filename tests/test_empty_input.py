"""Test the output of single-row and fixed-row-count reports on empty input."""

from starwright.campaign import queries as campaign
from starwright.quality import queries as quality
from starwright.sales import queries as sales
from tests.comparison import parametrize_queries

EXPECTED = {
    sales.kpi_revenue_totals: [(None, None, None, None)],
    sales.kpi_sales_volume: [(0, None, 0)],
    sales.kpi_cancellation_rate: [(0, None, None)],
    sales.report_sales_cards: [(None, 0, None, None)],
    sales.slice_sales: [("nothing", None, None, 0, None, None)],
    sales.sales_measures_cube: [],
    sales.daily_revenue_anomalies: [],
    campaign.kpi_conversion_global: [(0, None, None)],
    campaign.report_campaign_cards: [(0, 0, 0, None, 0)],
    campaign.campaign_measures_cube: [],
    quality.qa_sales_star_counts: [(0, 0, 0, 0)],
    quality.qa_campaign_star_counts: [(0, 0, 0, 12, 0, 0)],
}
EXPECTED_CHECK_COUNTS = {
    quality.qa_foreign_keys: 8,
    quality.qa_column_contracts: 72,
    quality.qa_stage_reconciliation: 3,
}


@parametrize_queries(*EXPECTED, on=["empty_source"])
def test_reports_return_expected_rows_on_empty_input(query, result):
    assert result.rows == EXPECTED[query]


@parametrize_queries(*EXPECTED_CHECK_COUNTS, on=["empty_source"])
def test_quality_checks_return_zero_counts_on_empty_input(query, result):
    assert len(result.rows) == EXPECTED_CHECK_COUNTS[query]
    assert {
        value for row in result.rows for value in row if not isinstance(value, str)
    } == {0}
