"""Date part expressions. None casts to timestamp, so all are time zone and locale independent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTH_CODES = tuple(name[:3].lower() for name in MONTH_NAMES)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _string_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def date_key(date: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.day(date)


def month_index(date: Column | str) -> Column:
    """Return months since year 0, a cheap grouping key whose differences are calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(index: Column) -> Column:
    """Format a `month_index` as 'yyyy-MM'."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def month_name(month: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the name for a month number (1-12). Entries in `names` must not contain spaces."""
    return F.get(_string_array_literal(names), month - 1)


def month_number(code: Column) -> Column:
    """Map the month codes 'jan' through 'dec' to 1-12, and any other value to null."""
    position = F.array_position(_string_array_literal(MONTH_CODES), code)
    return F.when(position > 0, position.cast("int"))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the calendar attributes of a date, keyed by column name."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": month_name(F.month(date)),
        "day": F.day(date),
        "day_of_week_name": F.get(
            _string_array_literal(WEEKDAY_NAMES), F.weekday(date)
        ),
    }
