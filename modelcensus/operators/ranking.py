"""Top-N and latest-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from modelcensus.functions.values import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``top_n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values; nulls rank lowest."""
    return top_n_per_group(df, keys, [desc(name) for name in order_by], 1).drop("place")
