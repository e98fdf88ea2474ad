"""Running totals and previous values over groups too large for one task.

A window sends each group to a single task. Here the rows are range-partitioned into evenly sized
slices instead, so a skewed group spans many slices. Each slice is scanned independently, then its
first group is merged with the carryover from the preceding slices (a parallel prefix scan).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from modelcensus.functions.values import ColumnOrName, column, named, zero_if_null
from modelcensus.sources.scratch import materialize

SLICE_COL = "_slice"
GROUP_COL = "_group"
CARRY_COL = "_carried"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over consecutive row ranges can be merged."""

    value: Column
    running: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: ColumnOrName) -> MergeableAggregate:
    """Sum the preceding rows, returning 0 for a group's first row."""
    return MergeableAggregate(
        column(value),
        F.sum,
        lambda v, _: F.sum(v),
        lambda acc, x: zero_if_null(acc) + zero_if_null(x),
    )


def preceding_count() -> MergeableAggregate:
    """Count the preceding rows."""
    return preceding_sum(lit(1))


def earlier_min(value: ColumnOrName) -> MergeableAggregate:
    """Compute the minimum over the preceding rows."""
    return MergeableAggregate(column(value), F.min, lambda v, _: F.min(v), least)


def earlier_max(value: ColumnOrName) -> MergeableAggregate:
    """Compute the maximum over the preceding rows."""
    return MergeableAggregate(column(value), F.max, lambda v, _: F.max(v), greatest)


def previous_non_null(value: ColumnOrName) -> MergeableAggregate:
    """Take the last non-null value in the preceding rows."""
    return MergeableAggregate(
        column(value),
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda acc, x: coalesce(x, acc),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows of each row's group.

    Without ``keys`` all rows form one group. The ``order`` columns sort ascending with nulls first;
    ties are ordered arbitrarily.
    The slices are materialized because their bounds are sampled and must not change afterwards.
    Sampling recomputes the last stage of ``df``, so materialize it first if that is expensive.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    sliced = materialize(partitioned.withColumn(SLICE_COL, spark_partition_id()))
    carryover_cols = dict.fromkeys(aggregates, lit(None))
    (max_slice_id,) = sliced.agg(F.max(SLICE_COL)).first()
    if max_slice_id:
        group_key = struct(*keys) if keys else col(SLICE_COL).isNotNull()
        sliced = _with_partition_carryover(
            sliced.withColumn(GROUP_COL, group_key), order, aggregates
        )
        sliced = sliced.repartitionById(max_slice_id + 1, SLICE_COL)
        carryover_cols = {name: col(CARRY_COL)[name] for name in aggregates}
    slice_window = _preceding_rows_window([SLICE_COL, *keys], order)
    running_cols = {
        name: agg.merge(carryover_cols[name], agg.running(agg.value).over(slice_window))
        for name, agg in aggregates.items()
    }
    return sliced.select(*df.columns, *named(**running_cols))


def _with_partition_carryover(
    sliced: DataFrame,
    order: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Attach to each row its group's aggregates over the preceding slices.

    Only the first and last group of a slice can span other slices, so both broadcast tables have
    at most two rows per shuffle partition, regardless of data size.
    """
    boundaries = sliced.groupBy(SLICE_COL).agg(
        array(F.min(GROUP_COL), F.max(GROUP_COL)).alias("groups")
    )
    boundaries = boundaries.select(SLICE_COL, explode("groups").alias(GROUP_COL))
    sort_key = struct(*order)
    totals = (
        sliced.join(broadcast(boundaries), [SLICE_COL, GROUP_COL], "semi")
        .groupBy(SLICE_COL, GROUP_COL)
        .agg(
            *named(
                **{
                    name: agg.total(agg.value, sort_key)
                    for name, agg in aggregates.items()
                }
            )
        )
    )
    window = _preceding_rows_window([GROUP_COL], [SLICE_COL])
    carryover_cols = {
        name: agg.running(col(name)).over(window) for name, agg in aggregates.items()
    }
    carryover = totals.select(
        SLICE_COL, GROUP_COL, struct(*named(**carryover_cols)).alias(CARRY_COL)
    )
    return sliced.join(broadcast(carryover), [SLICE_COL, GROUP_COL], "left")


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
