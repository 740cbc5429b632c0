"""Exact medians and percentiles of integer seconds for groups of any size.

Rows are first counted per group and value. This step uses map-side aggregation and spreads a hot
key across all reducers. It reduces each group to one histogram bin per distinct value, and only
those bins are ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return one ranked bin per group and ``value_col``, with its row count ``n`` and ``aggs``."""
    bins = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"), *aggs)
    return rank_cells(bins, keys, value_col)


def rank_cells(bins: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the cumulative and total ``n`` used by the quantile functions. Nulls are not ranked."""
    group_window = Window.partitionBy(*keys)
    weight = F.when(F.col(value_col).isNotNull(), F.col("n")).otherwise(0)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return bins.withColumns(
        {
            "_below": F.sum(weight).over(cumulative_window) - weight,
            "_ranked": F.sum(weight).over(group_window),
        }
    )


def percentile(
    value_col: str, percent: int, window: WindowSpec | None = None
) -> Column:
    """Aggregate a group's ranked bins into a linearly interpolated percentile.

    If ``window`` is given, it must be partitioned by the group, and every bin receives the result.
    """

    def value_at(position: Column) -> Column:
        value = F.max(F.when(F.col("_below") <= position, F.col(value_col)))
        return (value if window is None else value.over(window)).cast("double")

    scaled_position = percent * (F.col("_ranked") - 1)
    position = F.floor(scaled_position / 100)
    fraction = scaled_position % 100 / 100
    lower = value_at(position)
    upper = value_at(position + 1)
    return lower + (upper - lower) * (F.max(fraction) if window is None else fraction)


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Aggregate a group's ranked bins into a median, averaging the middle two for even counts."""
    return percentile(value_col, 50, window)


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ranked bins into the smallest value with ``percent`` of the rows at or below it."""
    reaches_percentile = 100 * (F.col("_below") + F.col("n")) >= percent * F.col(
        "_ranked"
    )
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def mid_rank() -> Column:
    """Return the 1-based average rank of a ranked bin's rows within their group."""
    return F.col("_below") + (F.col("n") + 1) / 2
