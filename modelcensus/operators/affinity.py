"""Exact item-to-item recommendations from a table of ``owner`` and ``item`` interactions.

The affinity of two items is the Jaccard similarity of their owner sets. The naive computation is
quadratic for two reasons, and both are avoided without approximation:

* A popular item has many neighbours and many owners. But an owner of k items needs only the top
  k + top_n - 1 neighbours of each, since those must include ``top_n`` items it doesn't use.
* A large owner (``patron``) produces very many item pairs, so only small owners' items are paired.
  Other items are grouped into cohorts (``circle``) by their set of large owners and compared at
  cohort level. Two cohorts are joined only if they share multiple large owners. When just one is
  shared, candidates come from that owner's rarest items, so a single huge owner doesn't cause a
  cross join of all cohorts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from modelcensus.functions.values import named, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.operators.running import preceding_count, with_running_aggregates
from modelcensus.sources.scratch import materialize

SMALL_OWNER_MAX_ITEMS = 64
COHORT_PAIR_KEYS = ["source_circle", "circle"]


def recommend_items(
    interactions: DataFrame,
    top_n: int,
    small_owner_max_items: int = SMALL_OWNER_MAX_ITEMS,
) -> DataFrame:
    """Return each owner's ``top_n`` unused items, with ``place``, ``score`` and ``source``.

    An item's score is its highest affinity with any item the owner uses, and that item is the
    source. Ties go to the smaller item and the smaller source. ``small_owner_max_items`` affects
    performance only, never the result.
    """
    interactions = materialize(interactions.select("owner", "item").distinct())
    is_large = col("owned") > small_owner_max_items
    owner_sizes = interactions.groupBy("owner").agg(count("*").alias("owned"))
    interactions = materialize(lookup_join(interactions, owner_sizes, "owner", "inner"))
    # Key each cohort by a 128-bit fingerprint of its large owners to avoid collecting a list.
    hashes = (bit_xor(when(is_large, xxhash64(lit(seed), "owner"))) for seed in (0, 1))
    cohort_key = when(bool_or(is_large), array(*hashes))
    items = interactions.groupBy("item").agg(
        *named(owners=count("*"), circle=cohort_key)
    )

    pairs = _count_cooccurrences(interactions.filter(~is_large), items)
    if not interactions.filter(is_large).isEmpty():
        cohort_interactions = materialize(
            lookup_join(
                interactions, items.filter("circle IS NOT NULL"), "item", "inner"
            )
        )
        large_owners = cohort_interactions.filter(is_large).select(
            "circle", "owned", *named(patron="owner")
        )
        large_owners = materialize(large_owners.distinct())
        pairs = materialize(pairs)
        pairs = lookup_join(
            pairs,
            _count_shared_large_owners(pairs.select(COHORT_PAIR_KEYS), large_owners),
            COHORT_PAIR_KEYS,
        )
        pairs = pairs.withColumn("shared", col("shared") + zero_if_null("shared_large"))
        candidates = _candidates_by_pair(interactions, pairs, top_n)
        candidates = candidates.union(
            _candidates_by_cohort(cohort_interactions, items, large_owners, top_n)
        )
    else:
        candidates = _candidates_by_pair(interactions, pairs, top_n)

    best_source = min_by("source", struct(-col("score"), "source"))
    best_scores = candidates.groupBy("owner", "item").agg(
        *named(score=F.max("score"), source=best_source)
    )
    unused = best_scores.join(interactions, ["owner", "item"], "anti")
    return top_n_per_group(unused, ["owner"], [desc("score"), "item"], top_n)


def _affinity_score(shared_col: str) -> Column:
    union_size = col("source_owners") + col("owners") - col(shared_col)
    return (col(shared_col) / union_size).alias("score")


def _explode_ranks(limit: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), limit - 1))


def _count_cooccurrences(small_owner_items: DataFrame, items: DataFrame) -> DataFrame:
    """Count the small owners ``shared`` by each ``source`` and ``item`` pair."""
    sources = small_owner_items.select("owner", *named(source="item"))
    pairs = small_owner_items.join(sources, "owner").filter("source != item")
    pairs = pairs.groupBy("source", "item").agg(count("*").alias("shared"))
    source_items = items.select(
        named(source="item", source_owners="owners", source_circle="circle")
    )
    return lookup_join(
        lookup_join(pairs, items, "item", "inner"), source_items, "source", "inner"
    )


def _candidates_by_pair(
    interactions: DataFrame, pairs: DataFrame, top_n: int
) -> DataFrame:
    """Return just enough nearest neighbours of each owned item to cover ``top_n`` unused items."""
    scored = pairs.select("source", "item", _affinity_score("shared")).withColumn(
        "gap", -col("score")
    )
    ranked = with_running_aggregates(
        scored, ["source"], ["gap", "item"], rank=preceding_count()
    )
    degrees = ranked.groupBy("source").agg(count("*").alias("neighbours"))
    sources = lookup_join(
        interactions.withColumnRenamed("item", "source"), degrees, "source", "inner"
    )
    limit = least("neighbours", col("owned") + top_n - 1)
    candidates = lookup_join(
        sources.withColumn("rank", _explode_ranks(limit)), ranked, ["source", "rank"]
    )
    return candidates.select("owner", "item", "score", "source")


def _count_shared_large_owners(pairs: DataFrame, large_owners: DataFrame) -> DataFrame:
    """Count the large owners shared by each given cohort pair, omitting pairs that share none."""
    source_owners = large_owners.select("patron", *named(source_circle="circle"))
    pair_owners = lookup_join(pairs.distinct(), source_owners, "source_circle", "inner")
    shared_owners = lookup_join(pair_owners, large_owners, ["circle", "patron"], "semi")
    return shared_owners.groupBy(COHORT_PAIR_KEYS).agg(count("*").alias("shared_large"))


def _find_overlapping_cohorts(large_owners: DataFrame) -> DataFrame:
    """Find the cohort pairs that share multiple large owners.

    At least one shared owner is the largest in neither cohort, so the self-join skips the largest.
    """
    largest = max_by("patron", struct("owned", "patron")).alias("patron")
    other_owners = large_owners.join(
        large_owners.groupBy("circle").agg(largest), ["circle", "patron"], "anti"
    )
    source_owners = other_owners.select("patron", *named(source_circle="circle"))
    candidates = materialize(
        lookup_join(other_owners, source_owners, "patron", "inner").select(
            COHORT_PAIR_KEYS
        )
    )
    return _count_shared_large_owners(candidates, large_owners).filter(
        "shared_large > 1"
    )


def _candidates_by_cohort(
    cohort_interactions: DataFrame,
    items: DataFrame,
    large_owners: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return the top candidates among items that co-occur only through large owners.

    For a fixed set of shared owners, affinity decreases as either item gains owners. So the best
    source is the owner's rarest item in one cohort, and the best candidates are the rarest items in
    the other. The same holds across all items of one large owner. If a pair has additional shared
    owners, its score is underestimated here and a higher-scoring candidate row supersedes it.
    """
    rarest = F.min(struct("owners", "item"))
    cohort_stats = cohort_interactions.groupBy("owner", "circle").agg(
        *named(rarest=rarest, held=count("*"))
    )
    cohort_stats = materialize(cohort_stats)
    sources = cohort_stats.select("owner", "rarest", *named(source_circle="circle"))
    cohort_pairs = lookup_join(
        sources, _find_overlapping_cohorts(large_owners), "source_circle", "inner"
    )
    cohort_pairs = lookup_join(
        cohort_pairs, cohort_stats.drop("rarest"), ["owner", "circle"]
    )
    owner_pairs = lookup_join(cohort_stats, large_owners, "circle", "inner").groupBy(
        "owner", "patron"
    )
    owner_pairs = owner_pairs.agg(
        *named(rarest=F.min("rarest"), held=F.sum("held"), shared_large=lit(1))
    )
    members = items.filter("circle IS NOT NULL")
    large_owner_items = lookup_join(members, large_owners, "circle", "inner")
    large_owner_candidates = _rarest_candidates(
        owner_pairs.filter("owner != patron"), large_owner_items, "patron", top_n
    )
    return _rarest_candidates(cohort_pairs, members, "circle", top_n).union(
        large_owner_candidates
    )


def _rarest_candidates(
    sources: DataFrame, members: DataFrame, group: str, top_n: int
) -> DataFrame:
    """Return enough of a group's rarest items to include ``top_n`` that the owner doesn't use."""
    ranked = with_running_aggregates(
        members, [group], ["owners", "item"], rank=preceding_count()
    )
    sources = sources.select(
        *("owner", group, "shared_large"),
        *named(source="rarest.item", source_owners="rarest.owners"),
        _explode_ranks(zero_if_null("held") + top_n).alias("rank"),
    )
    candidates = lookup_join(sources, ranked, [group, "rank"], "inner")
    return candidates.select("owner", "item", _affinity_score("shared_large"), "source")
