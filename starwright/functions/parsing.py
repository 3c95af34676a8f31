"""Formats that parse staged strings into typed values without failing the job on invalid input.

Cleaning calls `parse`. Column checks also call `well_formed` to distinguish malformed text from
out-of-range values. Leading and trailing spaces are ignored.
"""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F


class ValueFormat(Protocol):
    """Interface for validating and parsing the string representation of a data type."""

    has_range: ClassVar[bool]

    def well_formed(self, text: Column) -> Column:
        """Return whether the text matches the format, without checking its range."""

    def parse(self, text: Column) -> Column:
        """Return the typed value, or null if the text is malformed or out of range."""


def _matches_pattern(text: Column, pattern: str) -> Column:
    # Anchor with \z because $ would accept a trailing newline.
    return text.rlike(rf"^ *+{pattern} *+\z")


@dataclass(frozen=True)
class IntegerFormat:
    """An integer from `low` to `high` inclusive, written as ASCII digits with an optional sign."""

    low: int
    high: int
    has_range: ClassVar[bool] = True

    def well_formed(self, text: Column) -> Column:
        return _matches_pattern(text, "[+-]?[0-9]++")

    def parse(self, text: Column) -> Column:
        fits_int = -(2**31) <= self.low and self.high < 2**31
        value = text.try_cast("int" if fits_int else "bigint")
        return F.when(
            self.well_formed(text) & value.between(self.low, self.high), value
        )


@dataclass(frozen=True)
class DecimalFormat:
    """A number with optional sign, decimal point and exponent, rounded half away from zero."""

    precision: int
    scale: int
    has_range: ClassVar[bool] = True
    _DIGITS: ClassVar[str] = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

    def well_formed(self, text: Column) -> Column:
        return _matches_pattern(text, self._DIGITS + "(?:[eE][+-]?[0-9]++)?")

    def parse(self, text: Column) -> Column:
        # Handle extreme exponents as doubles first: a direct decimal cast would expand every zero
        # of '1e-999999999' and would reject '0e99'.
        magnitude = F.abs(text.try_cast("double"))
        scientific = F.when(magnitude < 1e-39, "0").when(magnitude < 1e39, text)
        valid_text = F.when(_matches_pattern(text, self._DIGITS), text).when(
            self.well_formed(text), scientific
        )
        return valid_text.try_cast(f"decimal({self.precision},{self.scale})")


@dataclass(frozen=True)
class PercentageFormat:
    """A plain number with optional percent signs and decimal comma, parsed as decimal(5,2)."""

    has_range: ClassVar[bool] = True

    @staticmethod
    def _number(text: Column) -> Column:
        return F.replace(F.replace(F.trim(text), F.lit("%")), F.lit(","), F.lit("."))

    def well_formed(self, text: Column) -> Column:
        return self._number(text).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")

    def parse(self, text: Column) -> Column:
        return F.when(
            self.well_formed(text), self._number(text).try_cast("decimal(5,2)")
        )


@dataclass(frozen=True)
class DateFormat:
    """A valid year-month-day date; zero padding is optional for the month and day."""

    has_range: ClassVar[bool] = False

    def well_formed(self, text: Column) -> Column:
        return self.parse(text).isNotNull()

    def parse(self, text: Column) -> Column:
        matches_format = _matches_pattern(
            text, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
        )
        return F.when(matches_format, text.try_cast("date"))
