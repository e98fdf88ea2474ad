"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in bins of geometrically increasing width (Masson et al., "DDSketch", 2019).
Merging sums the counts, so the result is independent of row order and partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, isnotnull, lit, log, when

from modelcensus.functions.values import named

RELATIVE_ERROR = 0.005
BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this are treated as zero. About 3,500 bins cover the range from here to 1e9.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-negative values per group and ``bin``. Nulls are skipped."""
    bin_index = when(
        col(value_col) > MIN_INDEXABLE_VALUE,
        ceil(log(value_col) / math.log(BIN_GROWTH_FACTOR)),
    )
    return (
        df.filter(isnotnull(value_col)).groupBy(*keys, bin_index.alias("bin")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's ``count`` and a column per quantile, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    bin_value = coalesce(
        F.pow(lit(BIN_GROWTH_FACTOR), "bin") * (1 - RELATIVE_ERROR), lit(0.0)
    )
    estimates = {
        name: F.min(when(col("reached") >= q, bin_value))
        for name, q in quantiles.items()
    }
    bins = sketches.withColumn("reached", cdf)
    return bins.groupBy(*keys).agg(*named(count=F.sum("count"), **estimates))
