"""Pack several string columns into one to reduce shuffle size.

In a shuffled row, each string takes an eight-byte slot and is padded to a multiple of eight bytes.
For short labels and IDs this overhead exceeds the data, and a packed row incurs it only once.
Spark can't prune or filter packed columns, so pack only those that must be shuffled anyway.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_COL = "_packed"
# Original strings for the rare rows that splitting `PACKED_COL` can't restore; otherwise null.
VERBATIM_COL = "_verbatim"

# The null marker sorts before the terminator, which sorts before any character, escaped or not.
_NULL = "chr(0)"
_END = "chr(1)"
_ESCAPE = "chr(2)"
_ESCAPE_CODES = {_ESCAPE: "'2'", _END: "'1'", _NULL: "'0'"}


def get_packable_columns(df: DataFrame, but: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, excluding those in `but`."""
    return [name for name, dtype in df.dtypes if dtype == "string" and name not in but]


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _escape_text(expr: str) -> str:
    for marker, code in _ESCAPE_CODES.items():
        expr = f"replace({expr}, {marker}, {_ESCAPE} || {code})"
    return expr


def pack(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Replace `string_cols` with `PACKED_COL` and `VERBATIM_COL`.

    `PACKED_COL` compares and sorts exactly like a composite key of those columns, nulls first.
    """
    quoted_cols = [_quote_identifier(name) for name in string_cols]
    marker_checks = (f"contains(_all_texts, {marker})" for marker in _ESCAPE_CODES)
    needs_verbatim = F.expr(
        " or ".join([*marker_checks, "not is_valid_utf8(_all_texts)"])
    )
    verbatim = F.when(needs_verbatim, F.array(*quoted_cols).cast("array<string>"))
    concat_args = ", ".join(
        [*(f"coalesce({name}, {_NULL})" for name in quoted_cols), "''"]
    )
    escaped = f"array_join(transform({VERBATIM_COL}, t -> {_escape_text('t')}), {_END}, {_NULL}) || {_END}"
    packed = F.expr(
        f"if({VERBATIM_COL} is null, concat_ws({_END}, {concat_args}), {escaped})"
    )
    return (
        df.withColumn("_all_texts", F.concat_ws(" ", *quoted_cols))
        .withColumn(VERBATIM_COL, verbatim)
        .withColumn(PACKED_COL, packed)
        .drop("_all_texts", *string_cols)
    )


def unpack(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Restore the packed `string_cols` as the last columns, preserving row order."""
    # The generator stops downstream filters from repeating the split for each column they read.
    split_df = df.selectExpr(
        "*", f"explode(array(split({PACKED_COL}, {_END}))) as _parts"
    )
    column_exprs = (
        f"case when {VERBATIM_COL} is not null then {VERBATIM_COL}[{index}]"
        f" when _parts[{index}] != {_NULL} then _parts[{index}] end as {_quote_identifier(name)}"
        for index, name in enumerate(string_cols)
    )
    return split_df.selectExpr("*", *column_exprs).drop(
        PACKED_COL, VERBATIM_COL, "_parts"
    )
