"""Running totals and lag/lead for groups of any size.

A plain window processes each group in one task, and a single job definition can account for a
third of all rows. This module range-partitions by group *and* sort order into slices of similar
size, so a skewed group spans many slices. Window functions run within each slice. The carry-over
between a group's slices is computed from one summary row per slice and joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from minutebook.operators.joins import lookup_join
from minutebook.workspace import checkpoint

_SLICE = "_slice"


class Scan(NamedTuple):
    """A window function decomposed so that it can be evaluated per slice and then merged."""

    value: Column
    # Applies the function to an input column over an ordered window.
    apply: Callable[[Column, WindowSpec], Column]
    # Aggregates (input, position) into a single value that represents the slice in ``apply``.
    summarise: Callable[[Column, Column], Column]
    # Merges the slice-local result with the carry-over from other slices; either may be null.
    combine: Callable[[Column, Column], Column]


def _sum(value: Column | str, frame: Callable[[WindowSpec], WindowSpec]) -> Scan:
    return Scan(
        _to_column(value),
        lambda column, window: F.sum(column).over(frame(window)),
        lambda column, _: F.sum(column),
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def sum_before(value: Column | str) -> Scan:
    """Sum ``value`` over the group's preceding rows, giving 0 for the first row."""
    return _sum(value, _preceding_frame)


def group_total(value: Column | str) -> Scan:
    """Sum ``value`` over the whole group."""
    return _sum(value, _unbounded_frame)._replace(
        combine=lambda local, total: F.coalesce(total, local)
    )


def count_before() -> Scan:
    """Count the group's preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> Scan:
    """Get the maximum ``value`` over the group's preceding rows, or null if there is none."""
    return Scan(
        _to_column(value),
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def previous_row(*cols: str) -> Scan:
    """Get ``cols`` from the group's previous row as a struct, or null for the first row."""
    return Scan(
        F.struct(*cols),
        lambda row, window: F.lag(row).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*cols: str) -> Scan:
    """Get ``cols`` from the group's next row as a struct, or null for the last row."""
    return Scan(
        F.struct(*cols),
        lambda row, window: F.lead(row).over(window),
        F.min_by,
        F.coalesce,
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows split into slices by ``partition_ordered_groups``, reusable across scans."""

    sliced: DataFrame
    # One row per slice, with its first and last group keys.
    ends: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    scanned: bool = False

    @property
    def rows(self) -> DataFrame:
        """The input rows plus any columns added by scans."""
        return self.sliced.drop(_SLICE)

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan. Chained calls may reference columns added by earlier calls."""
        local_window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        results = {
            name: scan.combine(
                scan.apply(scan.value, local_window), F.col(f"_carried.{name}")
            )
            for name, scan in scans.items()
        }
        # Safe to broadcast: at most two rows per partition.
        carry_df = F.broadcast(self._carried(scans))
        joined_df = lookup_join(
            self._one_task_per_slice(), carry_df, [_SLICE, *self.keys], "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(results).drop("_carried"), scanned=True
        )

    def _one_task_per_slice(self) -> DataFrame:
        """Partition by slice ID, as hashing could send many slices of a skewed group to a task."""
        if self.scanned:
            return self.sliced
        parallelism = self.sliced.sparkSession.sparkContext.defaultParallelism
        return self.sliced.repartitionById(
            max(parallelism, self.sliced.rdd.getNumPartitions()), _SLICE
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        position = F.struct(*self.order)
        # Only a slice's first and last groups can span other slices.
        is_boundary_group = F.array_contains("_ends", F.struct(*self.keys))
        boundary_df = self.sliced.join(F.broadcast(self.ends), _SLICE).filter(
            is_boundary_group
        )
        summaries = boundary_df.groupBy(_SLICE, *self.keys).agg(
            *[
                scan.summarise(scan.value, position).alias(name)
                for name, scan in scans.items()
            ]
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = [
            scan.apply(F.col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return (
            summaries.withColumns(
                {
                    "_carried": F.struct(*carry_cols),
                    "_slices": F.count("*").over(_unbounded_frame(cross_slice_window)),
                }
            )
            .filter(F.col("_slices") > 1)
            .select(_SLICE, *self.keys, "_carried")
        )


def partition_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Range-partition ``df`` for scans grouped by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group. The slices are checkpointed eagerly because their
    range bounds are sampled and must be identical for every scan. Select only the columns you need
    before calling this.
    """
    sliced = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    sliced = checkpoint(sliced)
    group_key = F.struct(*keys)
    slice_bounds = sliced.groupBy(_SLICE).agg(
        F.array(F.min(group_key), F.max(group_key)).alias("_ends")
    )
    return OrderedGroups(sliced, slice_bounds, tuple(keys), tuple(order_by))


def rank_by_amount(df: DataFrame, amount_col: str) -> DataFrame:
    """Rank all rows by an integer column in descending order, without a single-partition window.

    Adds ``rows_above`` and ``amount_above`` (the count and sum of strictly greater amounts),
    ``amount_tied`` (the sum of equal amounts) and ``amount_total``. All are null when the amount
    is null.
    """
    df = checkpoint(df)
    distinct_amounts = (
        df.filter(F.col(amount_col).isNotNull())
        .groupBy(amount_col)
        .agg(F.count("*").alias("_tied"), F.sum(amount_col).alias("amount_tied"))
        .withColumns({"_all": F.lit(0), "_descending": -F.col(amount_col)})
    )
    ranked = partition_ordered_groups(distinct_amounts, ["_all"], ["_descending"]).scan(
        rows_above=sum_before("_tied"),
        amount_above=sum_before("amount_tied"),
        amount_total=group_total("amount_tied"),
    )
    return lookup_join(
        df, ranked.rows.drop("_tied", "_all", "_descending"), [amount_col], "left"
    )
