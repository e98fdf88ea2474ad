"""DataFrame and Column helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    count,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from modelcensus.functions.values import named
from modelcensus.llm.batches import SLICE_BYTES, slice_by_bytes
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.operators.running import preceding_count, with_running_aggregates
from modelcensus.sources.scratch import materialize

# Broadcast materialized tables up to this size to avoid shuffling document text.
BROADCAST_THRESHOLD_BYTES = 8 * 2**20

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str = "text") -> Column:
    """Sanitize a text column for Python tasks: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def row_key() -> Column:
    """Return a hash key that distinguishes documents even if ``doc_id`` is null or not unique."""
    return xxhash64("doc_id", "text", isnull("text")).alias("row_key")


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` in batches of about ``max_bytes``, never splitting a text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[rows]).cast(return_type)
            for rows in slice_by_bytes(texts, max_bytes)
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    # Mark the UDF nondeterministic so Spark doesn't inline it into every filter on its result.
    return arrow_udf(
        apply_in_slices, from_arrow_type(return_type)
    ).asNondeterministic()(sanitize_text())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its files are small. Otherwise its joins use a shuffle."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        broadcast(df)
        if broadcast_enabled and size_bytes <= BROADCAST_THRESHOLD_BYTES
        else df
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step. Use for steps that materialize their results."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a gapless, zero-based ``rank`` within each group. Large groups span multiple tasks."""
    return with_running_aggregates(df, keys, order_by, rank=preceding_count())


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` (nulls last) in each group of documents.

    ``members`` holds the ``row_key``, ``doc_id`` and ``group`` of each candidate duplicate.
    If the retained row is itself duplicated, only one copy is kept.
    """
    row_counts = members.groupBy("group", "doc_id", "row_key").agg(
        count("*").alias("repeats")
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    first_keys = members.groupBy("group").agg(
        min_by("row_key", sort_key).alias("first_key")
    )
    duplicates = lookup_join(row_counts, first_keys, "group").where(
        "row_key != first_key OR repeats > 1"
    )
    duplicates = materialize(
        duplicates.select("row_key", *named(stays=expr("row_key = first_key")))
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key())
    unique_docs = lookup_join(
        keyed_docs, broadcast_if_small(duplicates), "row_key", "anti"
    ).select("row.*")
    if duplicates.where("stays").isEmpty():
        return unique_docs
    repeated_docs = lookup_join(
        keyed_docs, broadcast_if_small(duplicates).where("stays"), "row_key", "semi"
    )
    return unique_docs.union(
        top_n_per_group(repeated_docs, ["row_key"], [to_json("row")], 1).select("row.*")
    )
