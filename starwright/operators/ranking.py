"""Exact global ranking without the single-task bottleneck of an unpartitioned window."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import skew_join
from starwright.runtime import scratch

_RANGE_COL = "_range"
_SERIAL_COL = "_serial"
_POSITION_COL = "_position"


def _with_positions(ordered: DataFrame, counted: Column) -> tuple[DataFrame, int]:
    """Add zero-based row positions to a sorted DataFrame and count non-null `counted` values.

    The sort range-partitions the rows, and each task numbers its own partition. Only one summary
    row per partition is collected to compute the global offsets. Range boundaries are sampled and
    vary between runs, so the sorted rows are materialized before anything is derived from them.
    """
    materialized_df = scratch.materialize(
        ordered.withColumns(
            {
                _RANGE_COL: F.spark_partition_id(),
                _SERIAL_COL: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        materialized_df.groupBy(_RANGE_COL)
        .agg(F.min(_SERIAL_COL), F.count("*"), F.count(counted))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][_RANGE_COL] + 1 if partition_stats else 0)
    preceding_rows = total = 0
    for partition_id, min_row_id, row_count, non_null_count in partition_stats:
        offsets[partition_id] = preceding_rows - min_row_id
        preceding_rows += row_count
        total += non_null_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), _RANGE_COL)
    return (
        materialized_df.withColumn(_POSITION_COL, offset + F.col(_SERIAL_COL)).drop(
            _RANGE_COL, _SERIAL_COL
        ),
        total,
    )


def add_row_numbers(ordered: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at `after` + 1.

    `ordered` must come from an `orderBy` with no ties, optionally followed by a projection.
    """
    indexed_df, _ = _with_positions(ordered, F.lit(1))
    return indexed_df.select(
        (F.col(_POSITION_COL) + (after + 1)).alias(name), *ordered.columns
    )


def _ntile_at(position: Column, total: Column, tiles: int) -> Column:
    """Map a zero-based position in `total` rows to its ntile; the first tiles get the remainder."""
    if tiles < 1:
        raise ValueError(f"tiles must be at least 1, not {tiles}")
    size = F.call_function("div", total.cast("long"), F.lit(tiles))
    remainder = total % tiles
    bounds = {
        tile: tile * size + F.least(F.lit(tile), remainder)
        for tile in range(1, tiles + 1)
    }
    return F.coalesce(
        *(F.when(position < bound, tile) for tile, bound in bounds.items())
    )


def assign_ntiles(
    rows: DataFrame,
    value: str,
    tiebreaker: str,
    name: str,
    tiles: int,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns plus `ntile(tiles)` ordered by `value` and `tiebreaker`.

    Rows with a null value are excluded from the ranking and get a null tile. The tiebreaker is
    part of the sort key, so a heavily skewed value is spread across many tasks.
    """
    sorted_df = rows.orderBy(F.asc_nulls_last(value), tiebreaker)
    indexed_df, total = _with_positions(
        sorted_df.select(*dict.fromkeys([value, *keep])), F.col(value)
    )
    return indexed_df.select(
        *keep, _ntile_at(F.col(_POSITION_COL), F.lit(total), tiles).alias(name)
    )


def aggregate_by_ntile(
    rows: DataFrame, value: str, tiebreaker: str, name: str, tiles: int, amount_col: str
) -> DataFrame:
    """Count rows and sum `amount_col` per tile (as in `assign_ntiles`) and `value`.

    `value` must have a low-cardinality type, since one unpartitioned window orders its distinct
    values. Their counts determine the tile boundaries, and only rows whose value spans a boundary
    are sorted.
    """
    agg_exprs = F.count("*").alias("rows"), F.sum(amount_col).alias(amount_col)
    running_window = Window.orderBy(F.asc_nulls_last(value))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        _POSITION_COL: F.sum("rows").over(running_window) - F.col("rows"),
        "_total": F.sum(F.when(F.col(value).isNotNull(), F.col("rows"))).over(
            full_window
        ),
    }
    totals_df = scratch.materialize(
        rows.groupBy(value).agg(*agg_exprs).withColumns(window_exprs)
    )
    first_tile, last_tile = (
        _ntile_at(F.col(_POSITION_COL) + offset, F.col("_total"), tiles)
        for offset in (0, F.col("rows") - 1)
    )
    single_tile_df = totals_df.filter(first_tile.eqNullSafe(last_tile)).select(
        first_tile.alias(name), value, "rows", amount_col
    )
    boundary_groups = totals_df.filter(first_tile != last_tile).collect()
    if not boundary_groups:
        return single_tile_df

    boundary_df = rows.filter(
        F.col(value).isin([group[value] for group in boundary_groups])
    )
    indexed_df, _ = _with_positions(
        boundary_df.orderBy(value, tiebreaker).select(value, amount_col), F.lit(1)
    )
    offsets, preceding_rows = [], 0
    for group in sorted(boundary_groups):
        offsets.append(
            F.when(F.col(value) == group[value], group[_POSITION_COL] - preceding_rows)
        )
        preceding_rows += group["rows"]
    tile = _ntile_at(
        F.col(_POSITION_COL) + F.coalesce(*offsets),
        F.lit(boundary_groups[0]["_total"]),
        tiles,
    )
    return single_tile_df.union(indexed_df.groupBy(tile, value).agg(*agg_exprs))


def top_n_by_dense_rank(
    rows: DataFrame, value: str, name: str, max_rank: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose `value` is among the top `max_rank` in their group, with their dense rank.

    Only distinct values are ranked, and each map task emits at most `max_rank` of them per group,
    so any number of rows can tie without being shuffled to a single task.
    """
    rows = scratch.checkpoint(rows)
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(value)))
    top_values_df = (
        rows.select(*by, value)
        .distinct()
        .withColumn(name, rank)
        .filter(F.col(name) <= max_rank)
    )
    return skew_join(rows, top_values_df, [*by, value], nulls_match=True)
