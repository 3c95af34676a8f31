"""Expressions for recoding labels, handling sentinel values and binning numbers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.text import as_code


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null, so flags can be summed."""
    return F.when(condition, 1).otherwise(0)


def replace_code_with_label(text: Column, code: str, label: str) -> Column:
    """Replace text matching `code` with `label`, leaving other values and nulls unchanged."""
    return F.when(as_code(text) == code, label).otherwise(text)


def split_sentinel(value: Column, sentinel: int) -> tuple[Column, Column]:
    """Return a sentinel flag and the value with the sentinel nulled out, making it safe to average."""
    return flag(value == sentinel), F.when(value != sentinel, value)


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins; the first and last are open-ended.

    `below` maps exclusive upper bounds to labels. Larger values and nulls get `otherwise`.
    """

    below: Mapping[int, str]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        """All labels, lowest band first."""
        return [*(self.below[bound] for bound in sorted(self.below)), self.otherwise]

    def label(self, value: Column) -> Column:
        """Return the label of the band containing `value`."""
        candidates = [
            F.when(value < bound, self.below[bound]) for bound in sorted(self.below)
        ]
        return F.coalesce(*candidates, F.lit(self.otherwise))
