"""Test campaign business rules on small datasets with hand-calculated expected results."""

from decimal import Decimal as D

import pytest

from starwright.campaign import kpis, reports
from starwright.campaign.catalog import Campaign
from starwright.campaign.feeds import CONTACTS
from starwright.campaign.measures import CAMPAIGN_MEASURES, PREVIOUS_OUTCOME_COLUMN
from tests.rows import append_staging_rows, call


@pytest.fixture
def campaign_of(spark, source):
    def create_campaign(rows) -> Campaign:
        append_staging_rows(source, CONTACTS, rows)
        return Campaign(spark, source)

    return create_campaign


def calls(count: int, conversions: int = 0, **overrides) -> list[dict]:
    """Build `count` distinct calls, marking the first `conversions` as converted."""
    outcomes = ["yes"] * conversions + ["no"] * (count - conversions)
    return [call(duration=f"{n:03d}", y=y, **overrides) for n, y in enumerate(outcomes)]


def test_deduplicates_and_assigns_ids_by_load_time_then_raw_text(campaign_of):
    rows = [call(age="9"), call(age="10"), call(age="8"), call(age="8", loaded=1)]
    rows += [call(age="9", emp_var_rate="1.10"), call(age=None)]
    ages = campaign_of(rows).clean_contacts.select("contacto_id", "edad").collect()
    assert sorted(ages) == [(1, None), (2, 10), (3, 9), (4, 9), (5, 8)]


def test_code_matching_ignores_case_and_trailing_spaces(campaign_of):
    rows = [
        call(0, job="UNKNOWN ", pdays="+999", y="Yes "),
        call(1, job=" unknown", pdays="0", y=None),
    ]
    recoded_df = campaign_of(rows).clean_contacts.select(
        "contacto_id",
        "trabajo",
        "es_cliente_nuevo",
        "dias_desde_ultimo_contacto",
        "es_conversion",
    )
    assert sorted(recoded_df.collect()) == [
        (1, "Sin Información", 1, None, 1),
        (2, " unknown", 0, 0, 0),
    ]


def test_incomplete_calls_keep_profile_but_are_excluded_from_fact_table(campaign_of):
    rows = [
        call(0, job=None),
        call(1, month="mayo"),
        call(2, job="", month="MAY ", duration="NA"),
    ]
    campaign = campaign_of(rows)
    assert campaign.star_sizes().first() == (3, 3, 1, 12, 1, 3)
    assert campaign.fact_contacts.collect() == [
        (3, 2, 1, 1, 5, None, None, 1, 0, 1, None, 0)
    ]
    assert campaign.dim_month.collect()[8] == (9, "sep", "Septiembre", 9, "Q3")


def test_rates_avoid_floating_point_rounding_errors(campaign_of):
    mart = campaign_of(calls(160, 23)).calls
    assert kpis.overall_conversion(mart).first() == (160, 23, D("14.38"))


def test_euribor_quartiles_break_ties_by_call_order(campaign_of):
    quartiles = kpis.euribor_quartiles(campaign_of(calls(10, 4)).calls).collect()
    counts = [
        (row[0], row.total_contactos, row.total_conversiones) for row in quartiles
    ]
    assert counts == [(1, 3, 3), (2, 3, 1), (3, 2, 0), (4, 2, 0)]


def test_top_profiles_require_thirty_calls_and_sort_by_rate_descending(campaign_of):
    rows = calls(29, 29, job="few") + calls(30, 3, job="b") + calls(30, 3, job="a")
    top_profiles_df = kpis.top_profiles(
        campaign_of(rows + calls(30, 9, job="c")).vw_profile_kpis
    )
    assert [row.trabajo for row in top_profiles_df.collect()] == ["c", "a", "b"]


def test_sorts_channels_by_rate_descending_and_months_in_calendar_order(campaign_of):
    rows = calls(4, 1, contact="landline", month="apr") + calls(
        4, 3, contact="mobile", month="mar"
    )
    mart = campaign_of(rows + calls(2, contact="fax", month="DEC")).calls
    channels = kpis.conversion_by_channel(mart).collect()
    assert [row.tipo_contacto for row in channels] == ["mobile", "landline", "fax"]
    assert [row.numero_mes for row in reports.macro_trend(mart).collect()] == [3, 4, 12]


def test_prior_success_ratio_ignores_only_previous_outcome_slicer(campaign_of):
    rows = calls(5, 1, poutcome="failure") + calls(4, 3, poutcome="Success ")
    rows += calls(2, poutcome="success", contact="landline")
    rows += calls(1, poutcome="success", age="70")
    mart = campaign_of(rows).calls
    slicers = {PREVIOUS_OUTCOME_COLUMN: ["failure"], "tipo_contacto": ["mobile"]}
    measure_names = ["total_contactos", "conversion_ratio", "prior_success_ratio"]
    by_age_df = CAMPAIGN_MEASURES.evaluate(
        mart, measure_names, ["grupo_etario"], slicers
    )
    assert by_age_df.collect() == [("40-49", 5, 0.2, 0.75)]
    assert CAMPAIGN_MEASURES.evaluate(mart, measure_names, slicers=slicers).first() == (
        5,
        0.2,
        0.6,
    )
    assert CAMPAIGN_MEASURES.evaluate(mart, slicers={"mes": ["jan"]}).first() == (
        0,
        0,
        0,
        None,
        0,
    )
