"""Order-dependent operators for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lag, lead, lit


def with_previous(
    rows: DataFrame,
    value_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    slices: Column
) -> DataFrame:
    """Add ``previous``: ``value_col`` from the group's preceding row, or null for its first row.

    Equivalent to ``lag``, without sorting a whole group in one task. ``slices`` splits each group
    into ranges and must be non-decreasing in ``order``, which must be unique within a group. Each
    slice is sorted independently; only its first and last rows enter the group-wide window.
    """
    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    group_window = Window.partitionBy(*by).orderBy(*order)
    lagged_df = rows.withColumn("_slice", slices).withColumns(
        {
            "previous": lag(value_col).over(slice_window),
            "_first": lag(lit(False), default=True).over(slice_window),
            "_last": lead(lit(False), default=True).over(slice_window),
        }
    )
    boundary_df = lagged_df.where("_first OR _last").withColumn(
        "previous", lag(value_col).over(group_window)
    )
    return (
        lagged_df.where("NOT _first")
        .unionByName(boundary_df.where("_first"))
        .drop("_slice", "_first", "_last")
    )
