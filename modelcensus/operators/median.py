"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from modelcensus.operators.running import (
    preceding_sum,
    previous_non_null,
    with_running_aggregates,
)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    min_values: int = 1,
) -> DataFrame:
    """Return the keys and median (``output_col``) of groups with at least ``min_values`` values.

    Spark's built-in median holds all of a group's distinct values in one task's memory. This
    version counts each value, ranks them with a distributed running sum and keeps the middle one
    or two.
    """
    non_null = df.filter(col(value_col).isNotNull())
    # Each group also gets a null-valued subtotal row, which sorts first to forward-fill its size.
    counts = non_null.groupingSets(
        [[*keys, value_col], [*keys]], *keys, value_col
    ).count()
    is_subtotal = col(value_col).isNull()
    count = col("count")
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        below=preceding_sum(when(~is_subtotal, count)),
        group_size=previous_non_null(when(is_subtotal & (count >= min_values), count)),
    )
    middle = ranked.filter("group_size BETWEEN 2 * below AND 2 * (below + count)")
    return middle.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
