"""Builders for latest-value (SCD Type 1), junk and date dimensions.

Strings are compared exactly. With `collated`, case, accents and trailing spaces are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key, date_parts
from starwright.functions.text import collation_key
from starwright.operators.frames import with_pushdown_barrier
from starwright.operators.joins import skew_join
from starwright.operators.ranking import add_row_numbers
from starwright.runtime import scratch


def get_latest_attributes(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    attributes: Sequence[str],
    collated: bool = False,
) -> DataFrame:
    """Return the attributes of the latest row for each non-null key, according to `order_cols`.

    `order_cols` must uniquely identify a row so that all attributes come from the same one. Using
    an aggregate allows map-side reduction and pruning of unused attributes, and tells the
    optimizer that the key is unique.
    """
    if collated:
        keyed_df = rows.withColumn("_folded", collation_key(key))
        return get_latest_attributes(
            keyed_df, "_folded", order_cols, [key, *attributes]
        ).drop("_folded")
    sort_key = F.struct(*order_cols)
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*(F.max_by(name, sort_key).alias(name) for name in attributes))
    )


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum surrogate key, or 0 if there is none."""
    return rows.agg(F.max(key)).first()[0] or 0


@dataclass(frozen=True)
class JunkDimension:
    """Distinct combinations of `attributes`, each with a gapless surrogate `key`.

    Keys are assigned in order of `sort_first`, then the remaining attributes; null is treated as a
    regular value. `enrich` adds derived columns. If `collated`, each label gets one canonical
    spelling: the most frequent when it is first added, with ties broken by sort order.
    """

    key: str
    attributes: tuple[str, ...]
    sort_first: tuple[str, ...] = ()
    enrich: Callable[[DataFrame], DataFrame] | None = None
    collated: bool = False

    def build(self, rows: DataFrame) -> DataFrame:
        """Build the dimension from the combinations in `rows`, with keys starting at 1."""
        return self._numbered(self._combinations(rows), after=0)

    def additions(self, dim_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Return combinations in `rows` missing from `dim_df`, with keys following its maximum."""
        combinations_df = self._combinations(rows, dim_df)
        new_df = skew_join(
            combinations_df, dim_df, self.attributes, "left_anti", nulls_match=True
        )
        return self._numbered(new_df, get_max_key(dim_df, self.key))

    def look_up(self, rows: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Replace the attributes with their surrogate key, dropping rows with a null attribute."""
        lookup_df = self._comparable(dim_df).select(self.key, *self.attributes)
        return skew_join(self._comparable(rows), lookup_df, self.attributes).drop(
            *self.attributes
        )

    def _combinations(
        self, rows: DataFrame, dim_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct combinations in `rows`, reusing `dim_df` spellings if collated."""
        if not self.collated:
            return rows.select(*self.attributes).distinct()
        normalized_df = counts_df = scratch.materialize(
            rows.groupBy(*self.attributes).count()
        )
        for name in (name for name, dtype in counts_df.dtypes if dtype == "string"):
            ranked_df = counts_df.groupBy(name).agg((-F.sum("count")).alias("_rank"))
            if dim_df is not None:
                ranked_df = ranked_df.unionByName(
                    dim_df.select(name).distinct(), allowMissingColumns=True
                )
            canonical_df = ranked_df.groupBy(collation_key(name).alias("_key")).agg(
                F.min_by(name, F.struct("_rank", name)).alias(name)
            )
            keyed_df = normalized_df.withColumn("_key", collation_key(name)).drop(name)
            normalized_df = skew_join(keyed_df, canonical_df, ["_key"], "left")
        return normalized_df.select(*self.attributes).distinct()

    def _compared(self, rows: DataFrame) -> dict[str, Column]:
        """Return the expression used to join and sort on each attribute."""
        dtypes = dict(rows.dtypes)
        return {
            name: (
                collation_key(name)
                if self.collated and dtypes[name] == "string"
                else F.col(name)
            )
            for name in self.sort_first + self.attributes
        }

    def _comparable(self, rows: DataFrame) -> DataFrame:
        """Replace string attributes with their collation keys if `collated`.

        The keys are expensive, so a barrier stops a join's null filters from recomputing them.
        """
        if not self.collated:
            return rows
        return with_pushdown_barrier(
            rows.withColumns(self._compared(rows)), self.attributes
        )

    def _numbered(self, combinations_df: DataFrame, after: int) -> DataFrame:
        sort_keys = list(self._compared(combinations_df).values())
        numbered_df = add_row_numbers(
            combinations_df.orderBy(*sort_keys), self.key, after
        )
        return self.enrich(numbered_df) if self.enrich else numbered_df


def build_calendar(rows: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension with every day from the minimum to the maximum of `date_col`.

    Two mistyped years can stretch the range to millions of days, so dates are generated per year.
    """
    bounds_df = rows.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    years_df = bounds_df.withColumn(
        "year", F.explode(F.sequence(F.year("first"), F.year("last")))
    )
    start = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))
    end = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    by_century_df = years_df.repartition(
        min(parallelism, 100), F.floor(F.col("year") / 100)
    )
    dates_df = by_century_df.select(
        F.explode(F.sequence(start, end)).alias("full_date")
    )
    return dates_df.select(
        date_key("full_date").alias("date_id"), "full_date"
    ).withColumns(date_parts("full_date"))
