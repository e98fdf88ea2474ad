"""Graph algorithms on edge tables with ``src`` and ``dst`` columns.

Each iteration is materialized to shared storage. The algorithms run to completion, even on cyclic
graphs, and compress paths as they go: a chain of a thousand edges takes about ten iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from modelcensus.functions.values import named, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.sources.scratch import materialize

# Walks around a cycle double in length with each iteration; this cap prevents overflow.
INFINITE_LENGTH = 2**60

# Single-hop steps taken from the source nodes before switching to path doubling on the full graph.
MAX_SINGLE_HOP_STEPS = 4

# Number of PageRank steps that run as one query and so share one shuffle of the edges.
CHECKPOINT_INTERVAL = 4


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given at most one ``parent`` per node.

    A node whose parent is null or unknown is a root. Nodes on or leading into a cycle get nulls.
    Uses pointer jumping: each iteration points every unresolved node to its ancestor's ancestor.
    It reads only the previous iteration's output, since a node resolved earlier is still needed
    only if another node has just been resolved ``via`` it.
    """
    nodes = links.select(named(parent="node", has_parent=lit(True)))
    is_root = col("has_parent").isNull()
    initial_cols = named(
        ancestor=when(is_root, col("node")).otherwise(col("parent")),
        depth=(~is_root).cast("long"),
        is_settled=is_root,
    )
    state = lookup_join(links, nodes, "parent").select("node", *initial_cols)
    results, depth_limit = [], 1
    while True:
        state = materialize(state)
        resolved = state.filter("is_settled")
        pending = state.filter("NOT is_settled")
        results.append(resolved.select("node", *named(root="ancestor"), "depth"))
        # All depths below the limit are resolved. If the last level is empty, no node is deeper.
        if resolved.filter(col("depth") == depth_limit - 1).isEmpty():
            break
        pointer = struct("ancestor", "depth", "is_settled")
        next_pointers = state.select(named(ancestor="node", onward=pointer))
        if depth_limit > 1:
            resolved_earlier = resolved.withColumn(
                "depth", col("depth") - depth_limit // 2
            )
            next_pointers = next_pointers.union(
                resolved_earlier.select(
                    named(ancestor="via", onward=pointer)
                ).distinct()
            )
        jump_cols = named(via="ancestor", depth=col("depth") + col("onward.depth"))
        state = lookup_join(pending, next_pointers, "ancestor", "inner")
        state = state.select("node", "onward.ancestor", "onward.is_settled", *jump_cols)
        depth_limit *= 2
    rooted = reduce(DataFrame.union, results)
    return rooted.unionByName(pending.select("node"), allowMissingColumns=True)


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``src`` to every other reachable ``dst``.

    Each iteration extends the longest known paths by all known paths, doubling the search depth.
    """
    direct = edges.filter("src != dst").select("src", "dst").distinct()
    paths = materialize(direct.withColumn("hops", lit(1)))
    frontier, depth = paths, 1
    while not frontier.isEmpty():
        prefixes = frontier.select("src", *named(via="dst"))
        extended = lookup_join(
            prefixes, paths.withColumnRenamed("src", "via"), "via", "inner"
        )
        extended = extended.filter("src != dst").groupBy("src", "dst")
        extended = extended.agg((F.min("hops") + depth).alias("hops"))
        new_paths = materialize(extended.join(paths, ["src", "dst"], "anti"))
        depth *= 2
        paths = paths.union(new_paths)
        frontier = new_paths.filter(col("hops") == depth)
    return paths


def shortest_paths_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``all_pairs_shortest_paths`` restricted to the ``src`` nodes in ``sources``.

    The search starts one hop at a time. Only deep searches switch to repeatedly self-joining the
    edges to double the stride, so a chain of n edges costs n log n rows.
    """
    jumps = materialize(
        edges.filter("src != dst").select(*named(via="src"), "dst").distinct()
    )
    paths = materialize(
        sources.select("src", *named(dst="src", hops=lit(0))).distinct()
    )
    depth, stride = 0, 1
    while True:
        frontier = paths.filter(col("hops") > depth - stride).withColumnRenamed(
            "dst", "via"
        )
        extended = lookup_join(frontier, jumps, "via", "inner").groupBy("src", "dst")
        extended = extended.agg((F.min("hops") + stride).alias("hops"))
        new_paths = materialize(extended.join(paths, ["src", "dst"], "anti"))
        paths = paths.union(new_paths)
        depth = depth + stride
        if new_paths.filter(col("hops") == depth).isEmpty():
            return paths.filter("hops > 0")
        if depth >= MAX_SINGLE_HOP_STEPS:
            doubled = lookup_join(
                jumps.select(named(start="via", via="dst")), jumps, "via", "inner"
            )
            jumps = materialize(doubled.select(*named(via="start"), "dst").distinct())
            stride *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``.

    The smallest node itself is omitted. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), neither of which increases the
    edge count.
    """

    def with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = links.groupBy(col("high").alias(join_key)).agg(
            F.min("low").alias("smallest")
        )
        return lookup_join(links, min_neighbours, join_key)

    endpoints = named(high=greatest("src", "dst"), low=least("src", "dst"))
    links = materialize(edges.filter("src != dst").select(endpoints).distinct())
    while True:
        large_star = with_min_neighbour(links, "low").select(
            "high",
            *named(low=coalesce("smallest", "low"), moved=col("smallest").isNotNull()),
        )
        needs_relink = col("low") != col("smallest")
        small_star = with_min_neighbour(large_star, "high").select(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            *named(low="smallest", moved=needs_relink | col("moved")),
        )
        links = materialize(
            small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        if links.filter("moved").isEmpty():
            return links.select(named(node="high", component="low"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node``, given distinct edges between them.

    In each iteration all nodes get the same base score from teleportation and dangling nodes. A
    node's score is the latest base score plus the mass propagated from earlier ones. The weight
    propagated after k steps is independent of the base scores, so walk weights are computed first.
    Walks terminate except downstream of cycles, which makes later iterations nearly free.
    """
    walk_weights = _walk_weights(edges, iterations, damping)
    weight_by_step = dict(
        walk_weights.groupBy("steps").sum("weight").take(iterations + 1)
    )
    node_count = max(nodes.count(), 1)
    base_scores = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * weight_by_step.get(step, 0.0)
            for step, base in enumerate(base_scores, 1)
        )
        base_scores.insert(0, (1 - propagated_mass) / node_count)
    contribution = col("weight") * lit(base_scores)[col("steps")]
    received = (
        walk_weights.filter("steps > 0")
        .groupBy("node")
        .agg(F.sum(contribution).alias("received"))
    )
    score = (base_scores[0] + zero_if_null("received")).alias("score")
    return nodes.join(received, "node", "left").select("node", score)


def _walk_weights(edges: DataFrame, max_steps: int, damping: float) -> DataFrame:
    """Return the ``weight`` reaching each ``node`` after ``steps`` hops if all nodes start at 1."""
    edge_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    links = materialize(
        lookup_join(edges, edge_weights, "src", "inner").withColumnRenamed(
            "src", "node"
        )
    )
    frontier = links.select("node", *named(steps=lit(0), weight=lit(1.0))).distinct()
    results, pending = [frontier], []
    for steps in range(1, max_steps + 1):
        messages = lookup_join(links, frontier, "node", "inner")
        messages = messages.groupBy(named(node="dst", steps=col("steps") + 1))
        frontier = messages.agg(F.sum(col("weight") * col("share")).alias("weight"))
        pending.append(frontier)
        if len(pending) == CHECKPOINT_INTERVAL or steps == max_steps:
            results.append(materialize(reduce(DataFrame.union, pending)))
            frontier = results[-1].filter(col("steps") >= steps)
            pending = []
            if frontier.isEmpty():
                break
    return reduce(DataFrame.union, results)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` from each ``src``, or null if it can reach a cycle.

    Edges carry lengths. An edge with a null ``dst`` is closed: it represents a completed path. Each
    iteration contracts the *thin* nodes, which have at most one open edge left. Only the frontier
    is materialized: a node is added when one of its successors becomes thin, and removed once it
    is resolved and has no incoming edges left.
    """
    degrees = edges.groupBy("src").agg(count("*").alias("degree"))
    flagged_edges = lookup_join(
        edges, degrees.select(named(dst="src", is_inner=lit(True))), "dst"
    )
    edge_cols = named(dst=when(col("is_inner"), col("dst")), length=lit(1).cast("long"))
    flags = named(was_thin=lit(False), closed=lit(False))
    initial_walks = materialize(flagged_edges.select("src", *edge_cols, *flags))
    start_nodes = (
        initial_walks.groupBy("src").agg(count("dst").alias("open")).filter("open <= 1")
    )
    walks = lookup_join(initial_walks, start_nodes, "src", "semi")
    results = []
    while True:
        nodes = _summarize_open_edges(walks)
        resolved = nodes.filter("open_edges = 0")
        results.append(resolved.select(named(src="via", length="closed_length")))
        if len(results) > 1 and walks.filter("closed").isEmpty():
            break
        newly_thin = nodes.filter("open_edges <= 1 AND NOT was_thin").select(
            named(dst="via")
        )
        new_nodes = (
            lookup_join(initial_walks, newly_thin, "dst", "semi")
            .select("src")
            .distinct()
        )
        new_nodes = new_nodes.join(nodes.select(named(src="via")), "src", "anti")
        walks = materialize(
            _contract_paths(
                walks.union(lookup_join(initial_walks, new_nodes, "src", "semi")), nodes
            )
        )
    null_lengths = degrees.select("src", lit(None).alias("length"))
    lengths = reduce(DataFrame.union, results, null_lengths)
    return lengths.groupBy("src").agg(F.max("length").alias("length"))


def _summarize_open_edges(walks: DataFrame) -> DataFrame:
    """Return the open edge count, one successor and maximum edge lengths of each node ``via``."""
    is_open = col("dst").isNotNull()
    aggregates = named(
        open_edges=count("dst"),
        next_dst=F.max("dst"),
        open_length=F.max(when(is_open, col("length"))),
        closed_length=F.max(when(~is_open, col("length"))),
        was_thin=bool_or("was_thin"),
    )
    return walks.groupBy(col("src").alias("via")).agg(*aggregates)


def _contract_paths(walks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Bypass ``nodes`` with at most one open edge, and drop unreferenced resolved nodes."""
    thin_nodes = nodes.filter("open_edges <= 1").drop("was_thin")
    referenced = walks.select(named(via="dst", is_needed=lit(True))).distinct()
    is_removable = (col("open_edges") == 0) & isnull("is_needed")
    removal_flags = thin_nodes.join(referenced, "via", "left").select(
        named(src="via", leaves=is_removable)
    )
    active_walks = lookup_join(walks, removal_flags, "src").filter("leaves IS NOT TRUE")
    length = col("length")
    closed_edge = struct(
        *named(dst=lit(None), length=length + zero_if_null("closed_length"))
    )
    shortcut_edge = struct(
        *named(dst="next_dst", length=length + zero_if_null("open_length"))
    )
    replacements = when(isnull("open_edges"), array(struct("dst", "length")))
    contracted = lookup_join(
        active_walks.withColumn("via", col("dst")), thin_nodes, "via"
    ).select(
        "src",
        "leaves",
        "open_edges",
        inline(replacements.otherwise(array(closed_edge, shortcut_edge))),
    )
    aggregates = named(
        length=least(F.max("length"), lit(INFINITE_LENGTH)),
        was_thin=count("leaves") > 0,
        closed=count_if(col("open_edges") == 0) > 0,
    )
    return contracted.groupBy("src", "dst").agg(*aggregates)
