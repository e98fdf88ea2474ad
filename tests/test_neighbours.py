"""Test set similarity and item recommendations against brute-force pairwise comparison."""

import random

import pytest

from modelcensus.operators import affinity
from modelcensus.operators.affinity import recommend_items
from modelcensus.operators.similarity import find_similar_sets
from modelcensus.plans.learning.neighbours import similar_model_signatures
from tests.support.compare import table, values
from tests.support.graphs import jaccard, compute_recommendations
from tests.support.work import stored_rows


def assert_all_similar_pairs_found(matches: list[tuple], sets: dict) -> None:
    def has_similar_set(key) -> bool:
        return any(
            jaccard(sets[key], sets[other]) >= 0.7 for other in sets.keys() - {key}
        )

    assert [key for key, _, _ in matches] == sorted(filter(has_similar_set, sets))
    for key, matched_key, similarity in matches:
        assert key != matched_key
        assert similarity == jaccard(sets[key], sets[matched_key]) >= 0.7


def test_similar_signatures_match_brute_force(spark, export, brute_force):
    matches = values(similar_model_signatures(spark, export))
    assert_all_similar_pairs_found(matches, brute_force.latest_inputs)


def test_similar_sets_handle_varied_sizes_and_hot_buckets(spark):
    rng = random.Random(3)
    # Use few distinct items so each bucket holds more dissimilar sets than one pass can process.
    sets = [set(rng.sample(range(24), 10)) for _ in range(250)]
    sets += [{100, 101, 102, 103, 104, 105, 200 + i} for i in range(60)]
    for size in (1, 3, 10, 64, 65, 90, 92, 93, 300):
        items = range(size * 1000, size * 1000 + size)
        sets += [set(items), set(rng.sample(items, -(-7 * size // 10)))]
    df = table(spark, enumerate(map(list, sets)), "id int, items array<int>")
    assert_all_similar_pairs_found(
        values(find_similar_sets(df, 0.7)), dict(enumerate(sets))
    )


def test_similar_sets_avoid_pair_explosion_on_near_duplicates_and_near_misses(spark):
    group_size = 30_000
    near_duplicates_df = spark.range(group_size).selectExpr(
        "id", "array_append(sequence(-9L, -1L), id) AS items"
    )
    # Each set has six shared items and three grid coordinates, so similarity is at most 7/11.
    grid_expr = "array(100000 + id % 173, 200000 + id % 179, 300000 + id % 181)"
    near_misses_df = spark.range(group_size, 2 * group_size).selectExpr(
        "id", f"concat(sequence(-26L, -21L), {grid_expr})"
    )
    matches_df = find_similar_sets(near_duplicates_df.union(near_misses_df), 0.7)
    assert values(matches_df.groupBy("similarity").count()) == [(9 / 11, group_size)]


def test_similar_sets_reject_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(table(spark, [], "id int, items array<int>"), 0.5)


@pytest.mark.parametrize("small", [0, 4, 64])
def test_recommendations_are_independent_of_owner_size_threshold(spark, small):
    rng = random.Random(small)
    sizes = [40, 25, 9] + [rng.randint(1, 4) for _ in range(50)]
    interactions = {
        (owner, item)
        for owner, size in enumerate(sizes)
        for item in rng.sample(range(70), size)
    }
    interactions |= {(owner, 0) for owner in range(0, 50, 3)}
    result_df = recommend_items(
        table(spark, interactions, "owner int, item int"), 3, small
    )
    expected = sorted(compute_recommendations(interactions, 3))
    assert values(result_df, "owner", "place", "item", "score", "source") == expected


def test_recommendations_avoid_item_pair_explosion_for_large_owner(spark):
    num_items = 100_000
    large_owner_df = spark.range(num_items).selectExpr("-1L AS owner", "id AS item")
    small_owners_df = spark.range(0, num_items, 2).selectExpr(
        "id AS owner", "id AS item"
    )
    counts_df = (
        recommend_items(large_owner_df.union(small_owners_df), 3)
        .groupBy("place", "item", "score")
        .count()
    )
    assert values(counts_df) == [
        (rank, 2 * rank - 1, 0.5, num_items // 2) for rank in (1, 2, 3)
    ]


def test_cohort_pairs_scale_linearly_when_one_owner_has_all_items(spark, monkeypatch):
    def count_cohort_pairs(num_owners: int) -> int:
        items_df = spark.range(65 * num_owners)
        interactions_df = items_df.selectExpr(
            "explode(array(-1L, id div 65)) AS owner", "id AS item"
        )
        with stored_rows(
            monkeypatch, affinity, lambda columns: columns == affinity.COHORT_PAIR_KEYS
        ) as row_counts:
            assert recommend_items(interactions_df, 3).count() == 3 * num_owners
        return sum(row_counts)

    assert [count_cohort_pairs(200), count_cohort_pairs(400)] == [200, 400]
