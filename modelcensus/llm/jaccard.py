"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
If both prefixes are extended by k - 1, they must share k. Longer prefixes cost more to join but
leave fewer candidates to verify, so k is chosen per set by estimated cost (Wang, Li and
Feng, "Can We Beat the Prefix Filtering?", 2012).

Several optimizations keep the work near linear without introducing false negatives:

* Identical sets collapse into one node, and sets with too many private (unshared) shingles are
  excluded from the posting lists.
* Pairs are pruned by a positional filter and by bitmaps that bound their symmetric difference
  (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
* Sets in large posting lists are first compared with a few anchors, then with progressively more.
  Sets already in the same connected component are never paired.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from modelcensus.functions.values import named, zero_if_null
from modelcensus.llm.frames import (
    broadcast_if_small,
    deduplicate_by_group,
    row_key,
    stored_steps,
)
from modelcensus.llm.shingles import count_private_shingles, shingle_set_column
from modelcensus.operators.graph import connected_components
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.sources.scratch import materialize

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8

# Upper bound for k, which starts at 1. The choice of k doesn't affect which links are found.
MAX_PREFIX_MATCHES = 8

# Joining one posting list entry costs about as much as verifying this many shingles.
ENTRY_COST = 10

# Minimum sets per anchor for a posting list to use anchors, and the anchor multiplier per round.
LARGE_POSTING_LIST_SIZE = 8
ANCHOR_GROWTH = 32

BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
SET_METADATA_COLUMNS = ["node", "label", "size", "private", "matches", *BITMAP_COLUMNS]


class JaccardJoinResult(NamedTuple):
    """The component assignments and similarity links returned by ``jaccard_join``.

    ``documents`` has each row's doc_id, row_key, n_shingles, component_id and component_size,
    plus its ``node`` and ``group`` (the smallest node in its component). ``links`` has verified
    node pairs, ``src`` and ``dst``, with their ``jaccard`` similarity. By default it has enough
    links to connect each component. With ``all_links`` it has every similar pair, which can be
    about n ** 2 / 2 for a group of n near duplicates.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
    all_links: bool = False,
) -> JaccardJoinResult:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    ``component_id`` is the component's smallest ``doc_id``, and is null only if all its IDs are.
    Texts that are null or have no words are never linked. Every input row appears in the output,
    including duplicates. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    shingled = docs.select(
        "doc_id", row_key(), shingle_set_column(width, "node", "size").alias("set")
    )
    members = materialize(shingled.select("doc_id", "row_key", "set.*"))
    with stored_steps(docs.sparkSession):
        sets = _find_candidate_sets(docs, members, width, ratio)
        links, labels = _link_similar_sets(
            sets, _prefixes(sets, ratio), ratio, all_links
        )
    return JaccardJoinResult(_assign_components(members, labels), links)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``jaccard_join`` component."""
    clustered = jaccard_join(docs, width=width, threshold=threshold).documents
    return deduplicate_by_group(docs, clustered.filter("component_size > 1"))


def _meets_ratio(part: Column, total: Column, ratio: Fraction) -> Column:
    return part * ratio.denominator >= total * ratio.numerator


def _ceil_fraction(total: Column, share: Fraction) -> Column:
    dividend = total * share.numerator + share.denominator - 1
    return call_function("div", dividend, lit(share.denominator))


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that filters on it don't re-evaluate it."""
    return explode(array(expr))


def _find_candidate_sets(
    docs: DataFrame, members: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return the node, size and shingles of sets with enough shared shingles to reach ``ratio``."""
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    nodes = members.filter("size > 0").groupBy("node")
    nodes = nodes.agg(*named(size=F.max("size"), row_key=F.min("row_key")))
    nodes = nodes.join(
        count_private_shingles(docs, width, total_shingles), "node", "left"
    )
    candidates = nodes.filter(
        _meets_ratio(col("size") - zero_if_null("private"), col("size"), ratio)
    )
    candidate_keys = broadcast_if_small(materialize(candidates.select("row_key")))
    texts = lookup_join(
        docs.select(row_key(), "text"), candidate_keys, "row_key", "semi"
    )
    texts = top_n_per_group(texts, ["row_key"], ["row_key"], 1)
    sets = texts.select(
        shingle_set_column(width, "node", "size", "shingles").alias("set")
    )
    return materialize(sets.select("set.*"))


def _prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each node's ``prefix`` and ``SET_METADATA_COLUMNS``, except ``label``.

    ``matches`` holds the chosen k. A set's ``private`` shingles sort first, so they occupy prefix
    positions but never match.
    """
    size = col("size")
    shared_count = col("size") - col("private")

    def required_overlap(entry: Column, position: Column) -> Column:
        """Return the overlap needed by a set first matched here, or null if too few shingles remain."""
        lower_bound = _ceil_fraction(size, ratio)
        required = greatest(
            lower_bound, _ceil_fraction(size + entry["smallest"], ratio / (1 + ratio))
        )
        return when(required <= shared_count - position, required)

    base_prefix = F.slice(
        "order", 1, greatest(shared_count - _ceil_fraction(size, ratio) + 1, lit(0))
    )
    min_overlap = array_min(transform(base_prefix, required_overlap)).cast("int")
    slack = shared_count.cast("int") - col("least_overlap")

    def estimate_cost(matches: Column) -> Column:
        # A candidate appears in k posting lists, so each entry counts as 1/k of one. Shingles with
        # the same list fingerprint (``circle``) are adjacent, and only the first k add candidates.
        def posting_list_cost(entry: Column, position: Column) -> Column:
            adds_candidates = ~get("order", position - matches)["circle"].eqNullSafe(
                entry["circle"]
            )
            return entry["others"] * (
                ENTRY_COST + adds_candidates.cast("int") * size / matches
            )

        costs = transform(F.slice("order", 1, slack + matches), posting_list_cost)
        return F.round(aggregate(costs, lit(0.0), lambda acc, x: acc + x), 3)

    k_values = sequence(lit(1), least("least_overlap", lit(MAX_PREFIX_MATCHES)))
    costs_by_k = transform(
        k_values, lambda k: struct(*named(cost=estimate_cost(k), matches=k))
    )
    sorted_sets = (
        _sort_shingles_by_frequency(sets)
        .withColumn("least_overlap", _evaluate_once(min_overlap))
        .dropna()
    )
    sorted_sets = sorted_sets.withColumn("matches", array_min(costs_by_k)["matches"])
    prefix = F.slice("order.shingle", 1, slack + col("matches")).alias("prefix")
    return materialize(
        sorted_sets.select(
            "node", "size", "private", "matches", *BITMAP_COLUMNS, prefix
        )
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's shared shingles, rarest first, and a bitmap in which each flips one bit."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    fingerprint = bit_xor(pmod("node", lit(2**16)))
    aggregates = named(
        others=count("*") - 1, circle=fingerprint, smallest=F.min("size")
    )
    shingle_stats = postings.groupBy("shingle").agg(*aggregates).filter("others > 0")
    sorted_shingles = sort_array(
        collect_list(struct("others", "circle", "shingle", "smallest"))
    )
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    word_index = pmod(shiftright("shingle", 6), lit(len(BITMAP_COLUMNS)))
    bitmap = {
        name: zero_if_null(bit_xor(when(word_index == i, bit_mask)))
        for i, name in enumerate(BITMAP_COLUMNS)
    }
    by_set = lookup_join(postings, shingle_stats, "shingle", "inner").groupBy(
        "node", "size"
    )
    return by_set.agg(
        *named(order=sorted_shingles, private=col("size") - count("*"), **bitmap)
    )


def _link_similar_sets(
    sets: DataFrame, prefixes: DataFrame, ratio: Fraction, all_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and a mapping from each linked ``node`` to its ``component``.

    The mapping omits the smallest node of each component.
    """
    links = sets.limit(0).select(named(src="node", dst="node", jaccard=lit(1.0)))
    labels = links.select(named(node="src", component="dst"))
    postings = _unresolved_posting_lists(prefixes.withColumn("label", col("node")))
    num_anchors = 1
    while True:
        large_lists = postings.filter(
            col("holders") >= LARGE_POSTING_LIST_SIZE * num_anchors
        )
        if is_last_round := all_links or large_lists.isEmpty():
            candidates = _generate_candidate_pairs(postings, postings, ratio)
        else:
            # Sets with the fewest private shingles are central among their near duplicates.
            anchors = top_n_per_group(
                large_lists, ["shingle", "is_insider"], ["private", "node"], num_anchors
            )
            candidates = _generate_candidate_pairs(anchors, large_lists, ratio)
        new_links = _verified(candidates, sets, ratio)
        if has_new_links := not new_links.isEmpty():
            links = links.union(new_links)
            labels = connected_components(new_links.select("src", "dst").union(labels))
        if is_last_round:
            return links, labels
        if has_new_links:
            labelled = lookup_join(prefixes, labels, "node")
            postings = _unresolved_posting_lists(
                labelled.withColumn("label", coalesce("component", "node"))
            )
        num_anchors *= ANCHOR_GROWTH


def _unresolved_posting_lists(labelled: DataFrame) -> DataFrame:
    """Return the posting lists of prefix shingles that still span multiple components.

    ``holders`` is the list's length, ``ahead`` counts a set's remaining shingles including this
    one, and ``is_insider`` marks entries in the list's largest component.
    """
    postings = labelled.select(
        *SET_METADATA_COLUMNS, posexplode("prefix").alias("place", "shingle")
    )
    postings = postings.withColumn("ahead", F.expr("size - private - place")).drop(
        "place"
    )
    label_counts = postings.groupBy("shingle", "label").count()
    largest_label = F.max(struct("count", "label"))["label"]
    shingle_stats = label_counts.groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        *named(largest=largest_label, holders=F.sum("count"), groups=count("*"))
    )
    postings = lookup_join(
        postings, shingle_stats.filter("groups > 1"), "shingle", "inner"
    )
    postings = postings.withColumn("is_insider", F.expr("label = largest"))
    return materialize(postings.drop("largest", "groups"))


def _generate_candidate_pairs(
    anchors: DataFrame, postings: DataFrame, ratio: Fraction
) -> DataFrame:
    """Pair anchors with sets in other components whose prefix overlap reaches the smaller k."""
    probe_struct = struct(*SET_METADATA_COLUMNS, "ahead").alias("to")
    probes = postings.filter("NOT is_insider").select("shingle", probe_struct)
    pairs = lookup_join(anchors, probes, "shingle", "inner").filter(
        "label != to.label AND (is_insider OR (private, node) < (to.private, to.node))"
    )
    size_sum = col("size") + col("to.size")
    required_matches = least("matches", "to.matches")
    hamming_distance = sum(
        bit_count(col(word).bitwiseXOR(col(f"to.{word}"))) for word in BITMAP_COLUMNS
    )
    bitmap_bound = shiftright(
        size_sum - col("private") - col("to.private") - hamming_distance, 1
    )
    # Positional filter: at most k - 1 matches precede any of the first k common shingles.
    max_overlap = least(
        least("ahead", "to.ahead") + required_matches - 1,
        bitmap_bound,
        "size",
        "to.size",
    )
    endpoints = named(src=least("node", "to.node"), dst=greatest("node", "to.node"))
    candidates = pairs.filter(_meets_ratio(max_overlap, size_sum - max_overlap, ratio))
    match_counts = candidates.groupBy(
        *endpoints, required_matches.alias("required")
    ).count()
    return match_counts.filter("count >= required").select("src", "dst")


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    for side in ("src", "dst"):
        aliases = {side: "node", f"{side}_size": "size", f"{side}_shingles": "shingles"}
        pairs = lookup_join(pairs, sets.select(named(**aliases)), side, "inner")
    intersection = array_intersect("src_shingles", "dst_shingles")
    pairs = pairs.withColumn("common", _evaluate_once(F.size(intersection)))
    overlap = col("common").cast("long")
    union_size = col("src_size") + col("dst_size") - overlap
    links = pairs.filter(_meets_ratio(overlap, union_size, ratio))
    return materialize(
        links.select("src", "dst", (overlap / union_size).alias("jaccard"))
    )


def _assign_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    group = when(col("size") > 0, coalesce("component", "node")).alias("group")
    labelled = lookup_join(members, labels, "node").select(
        "doc_id", "row_key", "size", "node", group
    )
    group_stats = labelled.groupBy("group").agg(
        *named(first_id=F.min("doc_id"), members=count("*"))
    )
    return lookup_join(labelled, group_stats.filter("members > 1"), "group").select(
        *("doc_id", "row_key", "node", "group"),
        *named(
            n_shingles="size",
            component_id=coalesce("first_id", "doc_id"),
            component_size=coalesce("members", lit(1)),
        ),
    )
