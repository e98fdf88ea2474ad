"""Set similarity search that finds one match per set, if any, without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from modelcensus.functions.values import bind, named
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.sources.scratch import materialize

# Larger sets are bucketed by single items, since they would produce too many item pairs.
PAIRED_SET_SIZE = 64

# Initial and maximum number of sets that probe a bucket per pass. The rest are deferred.
INITIAL_PROBES = 16
MAX_PROBES = 512

# Keeps floating-point error from ruling out a pair that is exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one ``partner`` and its Jaccard ``similarity`` for each ``id`` that has a match.

    ``items`` is a non-empty array of distinct values. Every set with a match at or above the
    threshold is returned. Identical sets are paired directly, then deduplicated for the search.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0.5 and at most 1, not {threshold}"
        )
    sets = materialize(sets.select("id", sort_array("items").alias("items")))
    groups = materialize(
        sets.groupBy("items").agg(*named(first=F.min("id"), last=F.max("id")))
    )
    duplicate_id = when(col("id") == col("first"), col("last")).otherwise(col("first"))
    exact_matches = lookup_join(sets, groups.filter("first != last"), "items", "inner")
    exact_matches = exact_matches.select(
        "id", *named(partner=duplicate_id, similarity=lit(1.0))
    )
    distinct_sets = groups.select(
        "items", *named(id="first", is_alone=expr("first = last"))
    )
    return exact_matches.unionByName(_search_buckets(distinct_sets, threshold))


def _prefix_buckets(items_by_frequency: Column, threshold: float) -> Column:
    """Return a set's prefix-filter buckets. Distinct sets that meet the threshold always share one.

    With items sorted rarest first, a prefix one item longer than the allowed difference contains a
    common item, and extending it by one guarantees a second (Wang, Li and Feng, SIGMOD 2012). The
    more items a bucket key skips, the lower the size bound for a match first found in that bucket.
    """
    size = F.size(items_by_frequency)
    min_overlap = ceil(size * threshold - FLOAT_TOLERANCE).cast("int")
    prefix_length = size - min_overlap + 1

    def build_entry(bucket: Column, skipped: Column) -> Column:
        max_partner_size = (size - skipped) / threshold - skipped + FLOAT_TOLERANCE
        return struct(
            *named(bucket=bucket, size=size, largest_partner=max_partner_size)
        )

    def build_pair_buckets(items: Column) -> Column:
        def pair_with_preceding(item: Column, index: Column) -> Column:
            preceding = F.slice(items, 1, index)
            return transform(
                preceding, lambda other: build_entry(xxhash64(other, item), index - 1)
            )

        return flatten(transform(items, pair_with_preceding))

    pair_buckets = bind(
        F.slice(items_by_frequency, 1, prefix_length + 1), build_pair_buckets
    )
    item_buckets = transform(
        F.slice(items_by_frequency, 1, prefix_length),
        lambda item, index: build_entry(xxhash64(item), index),
    )
    return concat(
        when(min_overlap <= PAIRED_SET_SIZE, pair_buckets).otherwise(array()),
        when(size > PAIRED_SET_SIZE, item_buckets).otherwise(array()),
    )


def _get_bucket_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the sets in each ``bucket`` that could have a match in it."""
    items = sets.select("id", "is_alone", explode("items").alias("item"))
    # The collected list is bounded: it is the set's original array, reordered.
    sorted_sets = (
        lookup_join(items, items.groupBy("item").count(), "item", "inner")
        .groupBy("id", "is_alone")
        .agg(sort_array(collect_list(struct("count", "item")))["item"].alias("items"))
    )
    bucket_entries = inline(_prefix_buckets(col("items"), threshold))
    bucketed = materialize(sorted_sets.select("id", "is_alone", bucket_entries))
    bucket_stats = bucketed.groupBy("bucket").agg(
        *named(sets=count("*"), smallest=F.min("size"))
    )
    candidates = lookup_join(
        bucketed, bucket_stats.filter("sets > 1"), "bucket", "inner"
    )
    return candidates.filter("smallest <= largest_partner").select(bucketed.columns)


def _search_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find a match among the distinct sets for each set with no exact duplicate (``is_alone``).

    Each pass compares a few probe sets per bucket with its other members. Both sides of a match
    stop probing, so a large bucket of near-duplicates is resolved by its first few probes.
    """
    candidates = materialize(_get_bucket_candidates(sets, threshold))
    partner_sets = sets.select(named(partner="id", partner_items="items"))
    overlap = F.size(array_intersect("items", "partner_items"))
    similarity = overlap / F.size(array_union("items", "partner_items"))
    symmetric_pairs = expr("stack(2, id, partner, partner, id)").alias("id", "partner")
    best_partner = min_by("partner", struct(-col("similarity"), "partner"))

    matches = sets.select("id", *named(partner="id", similarity=lit(1.0))).limit(0)
    pending = candidates.filter("is_alone")
    probe_limit = INITIAL_PROBES
    while not pending.isEmpty():
        probes = top_n_per_group(pending, ["bucket"], ["id"], probe_limit)
        probe_lookup = probes.select(
            "bucket", struct(candidates.columns).alias("searcher")
        )
        pairs = (
            lookup_join(candidates, probe_lookup, "bucket", "inner")
            .filter(
                "size <= searcher.largest_partner AND searcher.size <= largest_partner"
            )
            .select("id", *named(partner="searcher.id"))
            .filter("id != partner")
            .distinct()
        )
        pairs = lookup_join(
            lookup_join(pairs, sets, "id", "inner"), partner_sets, "partner", "inner"
        )
        new_matches = pairs.withColumn("similarity", similarity).filter(
            col("similarity") >= threshold
        )
        per_set = matches.union(
            new_matches.select(symmetric_pairs, "similarity")
        ).groupBy("id")
        matches = materialize(
            per_set.agg(*named(partner=best_partner, similarity=F.max("similarity")))
        )
        unmatched = lookup_join(
            pending.join(probes, ["bucket", "id"], "anti"), matches, "id", "anti"
        )
        pending = materialize(unmatched)
        probe_limit = min(probe_limit * 4, MAX_PROBES)
    return matches.join(sets.filter("is_alone"), "id", "semi")
