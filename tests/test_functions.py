"""Unit tests for column functions."""

import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.campaign.marts import DURATION_BANDS
from starwright.campaign.star import AGE_BANDS
from starwright.functions import arithmetic, dates, text
from starwright.functions.parsing import (
    DateFormat,
    DecimalFormat,
    PercentageFormat,
    IntegerFormat,
)
from tests.rows import table


def assert_maps(spark, column_func, expected: dict, data_type: str = "string"):
    df = table(spark, f"value {data_type}", zip(expected))
    assert dict(df.select("value", column_func(F.col("value"))).collect()) == expected


def test_sentence_case_capitalises_first_letter_and_trims_only_spaces(spark):
    expected = {
        " sAN jOSE ": "San jose",
        "Al-Haro": "Al-haro",
        "ÑANDÚ": "Ñandú",
        "\tANA": "\tana",
        "": "",
        None: None,
    }
    assert_maps(spark, text.sentence_case, expected)


def test_is_blank_matches_null_empty_or_spaces(spark):
    assert_maps(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "0": False},
    )


def test_collation_key_ignores_only_case_accents_and_trailing_spaces(spark):
    expected = {
        "DÉCOR  ": "decor",
        unicodedata.normalize("NFD", "Décor"): "decor",
        " Decor": " decor",
        "decor\t": "decor\t",
        "Việt": "viet",
        "Йод": "иод",
        "ΟΔΌΣ": "οδοσ",
        "Søren": "søren",
        None: None,
    }
    assert_maps(spark, text.collation_key, expected)


def test_integer_parsing(spark):
    valid = {" +7 ": 7, "007": 7, "-0": 0, "255": 255}
    invalid = ["256", "-1", "2.0", "1e1", "7\t", "7\n", "٣", "9" * 40, "", "+", None]
    assert_maps(spark, IntegerFormat(0, 255).parse, valid | dict.fromkeys(invalid))


def test_decimal_parsing_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {"1.25": "1.3", "-1.25": "-1.3", ".5": "0.5", "5.": "5", " 1.5E+2 ": "150"}
    valid |= {"0.04" + "9" * 50: "0", "999.94": "999.9"}
    invalid = ["999.95", "1,5", "NaN", "Infinity", "1d", "1e", ".", "1.5\n", "", None]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    assert_maps(spark, DecimalFormat(4, 1).parse, expected | dict.fromkeys(invalid))


def test_decimal_parsing_handles_extreme_exponents(spark):
    zeros = dict.fromkeys(["0e99", "1e-999999999", "-1e-99999999999999"], Decimal(0))
    overflows = dict.fromkeys(["1e38", "1e2147483647", "1e99999999999999"])
    assert_maps(spark, DecimalFormat(4, 1).parse, zeros | overflows)


def test_percentage_parsing(spark):
    valid = {"15%": "15", "12,5": "12.5", "-5": "-5", " 150 ": "150", "12.345": "12.35"}
    invalid = ["abc", ".5", "5.", "+5", "10 %", "1000", "999.995", "5\n", "", None]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    assert_maps(spark, PercentageFormat().parse, expected | dict.fromkeys(invalid))


def test_date_parsing(spark):
    valid = {" 2024-2-29 ": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "24-01-05",
        "2024-01",
        "2024-01-05T10",
        "20240105",
        None,
    ]
    assert_maps(spark, DateFormat().parse, valid | dict.fromkeys(invalid))


def test_first_and_last_bands_are_unbounded(spark):
    ages = {17: "18-29", 29: "18-29", 30: "30-39", 59: "50-59", 60: "60+", None: "60+"}
    assert_maps(spark, AGE_BANDS.label, ages, "int")
    seconds = {
        59: "< 1 min",
        60: "1-3 min",
        599: "5-10 min",
        600: "10+ min",
        None: "10+ min",
    }
    assert_maps(spark, DURATION_BANDS.label, seconds, "int")


def test_date_parts_handle_date_skipped_by_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    dates_df = table(session, "d date", [[date(2011, 12, 30)]])
    row = dates_df.select(
        dates.date_key("d"),
        dates.month_label(dates.month_index("d")),
        *dates.date_parts("d").values(),
    ).first()
    assert row == (20111230, "2011-12", 2011, 4, 12, "December", 30, "Friday")


CENTS = st.integers(-(10**30), 10**30) | st.integers(-2000, 2000)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=40, max_size=80))
@example([(2300, 160), (-2300, 160), (49_999_999, 10**10), (5, 1000), (1, 0), (0, 0)])
def test_rounded_ratio_matches_exact_fraction_rounded_once(spark, pairs):
    amounts = [[Decimal(f"{cents}e-2") for cents in pair] for pair in pairs]
    df = table(spark, "n decimal(38,2), d decimal(38,2)", amounts)
    for n, d, ratio in df.select(
        "n", "d", arithmetic.rounded_ratio("n", "d")
    ).collect():
        if d == 0:
            assert ratio is None
            continue
        exact = Fraction(n) / Fraction(d)
        magnitude = Fraction(int(abs(exact) * 100 + Fraction(1, 2)), 100)
        assert Fraction(ratio) == (magnitude if exact >= 0 else -magnitude)
