"""Dashboard measures: named formulas that can be evaluated under any grouping and slicers."""

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.frames import create_label_rows, union_by_name

Slicers = Mapping[str, Collection]

_SELECTED_COL = "_selected"


def matches_slicers(slicers: Slicers) -> Column:
    """Build a predicate requiring every sliced column to equal one of its listed values.

    Include `None` in the values to match nulls.
    """
    for column, values in slicers.items():
        if isinstance(values, str):
            raise TypeError(
                f"slicer {column} needs a list of values, not the text {values!r}"
            )
    conditions = (
        F.col(column).isin(*values) | (F.col(column).isNull() & F.lit(None in values))
        for column, values in slicers.items()
    )
    return reduce(operator.and_, conditions, F.lit(True))


@dataclass(frozen=True)
class Selection:
    """The slicer values and optional group-by column for one chart."""

    slicers: Slicers = field(default_factory=dict)
    by: str | None = None


def selected_columns(selections: Mapping[str, Selection]) -> list[str]:
    """Return the columns that any of `selections` filters or groups by."""
    return [
        name for sel in selections.values() for name in (*sel.slicers, sel.by) if name
    ]


def prefilter_by_selections(
    df: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Keep rows that match any selection, ignoring slicers on columns missing from `df`."""
    columns = set(df.columns)
    conditions = (
        matches_slicers(
            {name: values for name, values in sel.slicers.items() if name in columns}
        )
        for sel in selections.values()
    )
    return df.filter(reduce(operator.or_, conditions, F.lit(False)))


@dataclass(frozen=True)
class MeasureSet:
    """The measure definitions for one mart.

    `summarise(df, by)` aggregates the mart into additive totals per group, and each of `formulas`
    derives a measure from those totals. A measure may apply a fixed filter to a slicer column: the
    totals in `pinned_totals` then ignore `pinned_slicer` but respect all other slicers.
    """

    summarise: Callable[[DataFrame, Sequence[str]], DataFrame]
    formulas: Mapping[str, Callable[[], Column]]
    pinned_slicer: str | None = None
    pinned_totals: tuple[str, ...] = ()

    def columns(self, names: Sequence[str] | None = None) -> list[Column]:
        """Return the named measures (all by default) as expressions over the totals."""
        unknown = set(names or ()) - set(self.formulas)
        if unknown:
            raise ValueError(
                f"unknown measures {sorted(unknown)}; choose from {[*self.formulas]}"
            )
        return [self.formulas[name]().alias(name) for name in names or self.formulas]

    def evaluate(
        self,
        df: DataFrame,
        measures: Sequence[str] | None = None,
        by: Sequence[str] = (),
        slicers: Slicers | None = None,
    ) -> DataFrame:
        """Compute measures per group with matching rows, or exactly one row if `by` is empty."""
        in_scope, is_selected = self._conditions(slicers or {})
        df = df.filter(in_scope)
        if self.pinned_slicer in (slicers or {}):
            subtotals_df = self.summarise(
                df.withColumn(_SELECTED_COL, is_selected), [*by, _SELECTED_COL]
            )
            totals_df = self._combine(subtotals_df, by)
        else:
            totals_df = self.summarise(df, by)
        return totals_df.select(*by, *self.columns(measures))

    def evaluate_selections(
        self,
        df: DataFrame,
        selections: Mapping[str, Selection],
        measures: Sequence[str] | None = None,
    ) -> DataFrame:
        """Evaluate all selections in one pass, with a row per `selection` and `group_value`."""
        selection_structs = []
        for name, selection in selections.items():
            in_scope, is_selected = self._conditions(selection.slicers)
            group_value = F.col(selection.by) if selection.by else F.lit(None)
            selection_structs.append(
                F.struct(
                    F.when(in_scope, name).alias("selection"),
                    group_value.cast("string").alias("group_value"),
                    is_selected.alias(_SELECTED_COL),
                )
            )
        by = ["selection", "group_value"]
        exploded_df = df.select("*", F.inline(F.array(*selection_structs))).dropna(
            subset="selection"
        )
        ungrouped = [name for name, selection in selections.items() if not selection.by]
        placeholder_df = create_label_rows(df.sparkSession, "selection", ungrouped)
        subtotals_df = union_by_name(
            [
                self.summarise(exploded_df, [*by, _SELECTED_COL]),
                placeholder_df.withColumn(_SELECTED_COL, F.lit(True)),
            ]
        )
        return self._combine(subtotals_df, by).select(*by, *self.columns(measures))

    def _conditions(self, slicers: Slicers) -> tuple[Column, Column]:
        """Return the filter applied to all totals and the filter that pinned totals ignore."""
        common = {
            name: values
            for name, values in slicers.items()
            if name != self.pinned_slicer
        }
        pinned = {
            name: values
            for name, values in slicers.items()
            if name == self.pinned_slicer
        }
        return matches_slicers(common), matches_slicers(pinned)

    def _combine(self, subtotals_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Sum the subtotals per group, including unselected rows only in pinned totals."""
        is_selected = F.col(_SELECTED_COL)
        agg_exprs = [
            F.sum(
                name if name in self.pinned_totals else F.when(is_selected, F.col(name))
            ).alias(name)
            for name in subtotals_df.columns
            if name not in (*by, _SELECTED_COL)
        ]
        totals_df = subtotals_df.groupBy(*by).agg(
            F.bool_or(is_selected).alias(_SELECTED_COL), *agg_exprs
        )
        return totals_df.filter(is_selected) if by else totals_df
