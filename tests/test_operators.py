"""Test lookup joins, running aggregates and medians for correctness and skew handling."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from modelcensus.operators import running
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.median import exact_median
from modelcensus.operators.ranking import top_n_per_group
from tests.support.compare import physical_plan, table, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a unique ``id`` in which half the rows share one ``key``."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(ROWS, numPartitions=8).withColumn("key", key)


def get_max_task_row_fraction(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, 3, None), ("a", 1, "x"), ("b", 2, None)]),
        ("inner", [("a", 1, "x")]),
        ("semi", [("a", 1)]),
        ("anti", [(None, 3), ("b", 2)]),
    ],
)
def test_lookup_never_matches_null_keys(spark, how, expected):
    df = table(spark, [("a", 1), ("b", 2), (None, 3)], "key string, id int")
    lookup_df = table(spark, [("a", "x"), (None, "y")], "key string, found string")
    assert values(lookup_join(df, lookup_df, "key", how)) == expected


def test_lookup_splits_skewed_partition_unlike_plain_join(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    assert get_max_task_row_fraction(skewed.join(key_counts_df, "key", "left")) >= 0.5
    assert get_max_task_row_fraction(lookup_join(skewed, key_counts_df, "key")) < 0.2


def test_top_n_limits_rows_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2)
    assert values(top_df.filter("key = 0"), "place", "id") == [
        (1, ROWS - 2),
        (2, ROWS - 4),
    ]
    assert "2, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_running_aggregates_match_sequential_scan(spark, configure, slices):
    configure({"spark.sql.shuffle.partitions": str(slices)})
    rng = random.Random(slices)
    keys = ["hot"] * 6 + [None, "a", "b", "z"]
    numbers = [None] * 6 + [-4, 0, 3, 9]
    rows = [(rng.choice(keys), i or None, rng.choice(numbers)) for i in range(150)]
    result_df = running.with_running_aggregates(
        table(spark, rows, "key string, at int, number int"),
        ["key"],
        ["at"],
        total=running.preceding_sum("number"),
        low=running.earlier_min("number"),
        high=running.earlier_max("number"),
        last=running.previous_non_null("number"),
    )
    actual = values(result_df)
    assert len(actual) == len(rows)
    for _, group in groupby(actual, key=lambda row: row[0]):
        preceding = []
        for _, _, number, *aggregates in group:
            min_max_last = (
                [min(preceding), max(preceding), preceding[-1]]
                if preceding
                else [None] * 3
            )
            assert aggregates == [sum(preceding), *min_max_last]
            preceding += [] if number is None else [number]


def test_running_aggregates_distribute_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "24"})
    ranked_df = running.with_running_aggregates(
        skewed, ["key"], ["id"], rank=running.preceding_count()
    )
    assert get_max_task_row_fraction(ranked_df) < 0.1
    assert ranked_df.filter("key = 0 AND id != 2 * rank").isEmpty()


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(size) for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 400)
    }
    groups[0] = [5] * 100 + [6] * 100
    rows = [
        (key, number) for key, numbers in groups.items() for number in [*numbers, None]
    ]
    medians_df = exact_median(
        table(spark, rows, "key int, x int"), ["key"], "x", "median", 2
    )
    expected = [
        (key, statistics.median(groups[key])) for key in sorted(groups) if key != 1
    ]
    assert values(medians_df) == expected
