"""Count list elements that may have been delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earmark.functions.sql import named_exprs


def count_distinct_positions(
    df: DataFrame, group_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Return partial distinct counts (*group_cols, count) of the integer ``position_col``, for the caller to sum.

    Positions are encoded in 64-bit bitmaps to deduplicate and count them in a single shuffle.
    """
    buckets = df.groupBy(
        *group_cols, *named_exprs(stretch=f"shiftright({position_col}, 6)")
    )
    return buckets.agg(
        *named_exprs(
            count=f"bigint(bit_count(bit_or(shiftleft(1L, {position_col} & 63))))"
        )
    ).drop("stretch")
