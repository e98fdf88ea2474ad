"""Sharding that co-locates linked documents using balanced label propagation.

In each iteration, every document requests the shard containing most of its neighbours. Moves are
applied in descending order of gain, subject to quotas that enforce shard capacity (based on Ugander
and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013). Documents with
no neighbour in their shard are then redistributed to balance the shards.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from modelcensus.functions.values import named, zero_if_null
from modelcensus.llm.frames import rank_within_groups
from modelcensus.operators.joins import lookup_join
from modelcensus.sources.scratch import materialize

log = logging.getLogger(__name__)

# Propagation stops when no move is feasible, or with a warning after this many iterations.
MAX_ITERATIONS = 20

Route = tuple[int, int]


def link_by_column(df: DataFrame, column: str) -> DataFrame:
    """Link each ``doc_id`` (``src``) to the smallest id (``dst``) with the same column value."""
    groups = df.groupBy(column).agg(*named(dst=F.min("doc_id"), members=F.count("*")))
    members = df.select(column, *named(src="doc_id"))
    links = lookup_join(members, groups.filter("members > 1"), column, "inner")
    return links.filter("src != dst").select("src", "dst")


def shard_linked_documents(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``docs`` with a ``shard`` and a contiguous ``slot`` index within each shard.

    Shard row counts differ by at most one, so a group that exceeds a shard's capacity is split.
    ``links`` holds ``doc_id`` pairs in ``src`` and ``dst``; direction, duplicates and unknown ids
    are ignored. Rows with the same id move together, and null ids have no links. Ties are broken
    by a hash of the id. Existing ``shard`` and ``slot`` columns are replaced, and empty input
    returns no rows. Entire rows are shuffled, so pass only the required columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = docs.drop("shard", "slot").select(
        struct("*").alias("row"), *named(node="doc_id")
    )
    total = df.count()
    capacities = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    edges = _build_symmetric_edges(links, df)
    initial_shard = pmod(xxhash64("node"), lit(num_shards)).cast("int").alias("shard")
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    gains = _compute_move_gains(edges, degrees.select("*", initial_shard))
    for step in range(max_steps + 1):
        proposals = gains.withColumns(_propose_moves(step))
        free_capacity, demand, deferred = _count_move_requests(proposals, capacities)
        num_movable = sum(plan_quotas(demand + deferred, free_capacity).values())
        if step and not num_movable:
            break
        if step == max_steps:
            log.warning(
                "%d documents could still move after %d steps", num_movable, step
            )
            break
        if quotas := plan_quotas(demand, free_capacity):
            gains = _compute_move_gains(edges, _apply_moves(proposals, demand, quotas))
    return _assign_slots(lookup_join(df, gains, "node"), capacities)


def _build_symmetric_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the deduplicated links between known documents, once in each direction."""
    endpoints = named(node=least("src", "dst"), neighbour=greatest("src", "dst"))
    pairs = links.filter("src != dst").select(endpoints)
    for endpoint in ("node", "neighbour"):
        pairs = lookup_join(
            pairs, nodes.select(col("node").alias(endpoint)), endpoint, "semi"
        )
    both_directions = array(
        struct("node", "neighbour"), struct(*named(node="neighbour", neighbour="node"))
    )
    return materialize(pairs.distinct().select(inline(both_directions)))


def _compute_move_gains(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ``gain`` of moving each ``node`` from its current ``shard`` to the ``best`` one.

    ``at_home`` counts the neighbours in the current shard. ``leader`` is the smallest id among
    the node and its neighbours, and is returned with its own shard and degree.
    """
    neighbour_cols = named(neighbour="node", there="shard", links="degree")
    neighbourhood = lookup_join(edges, labels.select(neighbour_cols), "neighbour")
    neighbourhood = neighbourhood.unionByName(labels.select("node", *neighbour_cols))
    is_self_loop = col("neighbour") == col("node")
    vote_aggs = named(
        votes=count_if(~is_self_loop),
        is_home=bool_or(is_self_loop),
        first=F.min("neighbour"),
        links=min_by("links", "neighbour"),
    )
    votes = neighbourhood.groupBy("node", "there").agg(*vote_aggs)
    internal_degree = F.max(when(col("is_home"), col("votes")))
    node_aggs = named(
        shard=F.max(when(col("is_home"), col("there"))),
        at_home=internal_degree,
        best=min_by("there", struct(-col("votes"), "first")),
        gain=F.max("votes") - internal_degree,
        leader=F.min("first"),
        leader_shard=min_by("there", "first"),
        leader_degree=min_by("links", "first"),
        degree=F.sum("votes"),
    )
    return materialize(votes.groupBy("node").agg(*node_aggs))


def _propose_moves(step: int) -> dict[str, Column]:
    """Return columns for a node's ``target`` shard and whether it ``may_move`` in this step.

    Two neighbours moving simultaneously would just swap shards. To avoid this, all nodes target
    their leader's shard in the first step, and two random halves of the nodes alternate afterwards.
    """
    if step == 0:
        return {"target": nullif("leader_shard", "shard"), "may_move": lit(True)}
    parity = pmod(xxhash64("node", lit((step + 1) // 2)), lit(2))
    return {
        "target": when(col("gain") > 0, col("best")),
        "may_move": parity == step % 2,
    }


def _count_move_requests(
    proposals: DataFrame, capacities: Sequence[int]
) -> tuple[list[int], Counter, Counter]:
    """Return free capacity per shard, and eligible and deferred move counts per shard pair."""
    free_capacity = list(capacities)
    demand = Counter()
    deferred = Counter()
    route_counts = proposals.groupBy("shard", "target", "may_move").count()
    for source, target, may_move, count in route_counts.collect():
        free_capacity[source] -= count
        if target is not None:
            (demand if may_move else deferred)[source, target] = count
    return free_capacity, demand, deferred


def plan_quotas(
    demand: Mapping[Route, int], free_capacity: Sequence[int]
) -> dict[Route, int]:
    """Compute how many requested moves are allowed for each (source, target) shard pair.

    Requests in opposite directions are matched as swaps. Each shard then allocates its free
    capacity, including that released by outgoing moves, in proportion to the remaining demand.
    """
    free_capacity = list(free_capacity)
    quotas = {
        (a, b): min(requested, demand.get((b, a), 0))
        for (a, b), requested in demand.items()
    }
    for _ in range(len(free_capacity)):
        previous_total = sum(quotas.values())
        pending = Counter()
        for route, requested in demand.items():
            pending[route[1]] += requested - quotas[route]
        for (source, target), requested in sorted(demand.items()):
            if unmet := requested - quotas[source, target]:
                granted = min(
                    unmet, max(free_capacity[target], 0) * unmet // pending[target]
                )
                quotas[source, target] += granted
                pending[target] -= unmet
                free_capacity[target] -= granted
                free_capacity[source] += granted
        if sum(quotas.values()) == previous_total:
            break
    return {route: quota for route, quota in quotas.items() if quota}


def _apply_moves(
    proposals: DataFrame, demand: Mapping[Route, int], quotas: Mapping[Route, int]
) -> DataFrame:
    """Apply the highest-gain moves within the quotas and return each ``node`` with its ``shard``.

    Ties favour small groups, so a group that cannot fit anyway doesn't cause them to be split too.
    """
    proposals = proposals.withColumn("target", when(col("may_move"), col("target")))
    if quotas == demand:
        return proposals.withColumn("shard", coalesce("target", "shard"))
    routes = [
        {"shard": a, "target": b, "quota": quota} for (a, b), quota in quotas.items()
    ]
    routes = broadcast(
        proposals.sparkSession.createDataFrame(pa.Table.from_pylist(routes))
    )
    moves = proposals.filter("target IS NOT NULL").withColumn("loss", -col("gain"))
    moves = rank_within_groups(
        moves, ["shard", "target"], ["loss", "leader_degree", "leader", "node"]
    )
    shard = when(col("rank") < col("quota"), col("target")).otherwise(col("shard"))
    updated = moves.join(routes, ["shard", "target"], "left").withColumn("shard", shard)
    label_cols = ["node", "degree", "shard"]
    return materialize(
        updated.select(label_cols).union(
            proposals.filter("target IS NULL").select(label_cols)
        )
    )


def _assign_slots(df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Assign slots to rows with a neighbour in their shard, then fill free slots with the rest."""
    pinned_shard = (
        when(zero_if_null("at_home") > 0, col("shard")).otherwise(-1).alias("shard")
    )
    sort_key = xxhash64(coalesce("leader", "node")).alias("order")
    df = materialize(df.select("row", "node", pinned_shard, sort_key))
    counts = Counter(dict(df.groupBy("shard").count().collect()))
    used_slots = [
        min(counts[shard], capacity) for shard, capacity in enumerate(capacities)
    ]
    # Unpinned rows are redistributed first, followed by each shard's overflow.
    overflow = [
        counts[-1],
        *(counts[shard] - used for shard, used in enumerate(used_slots)),
    ]
    free_offsets = [
        0,
        *accumulate(c - used for c, used in zip(capacities, used_slots, strict=True)),
    ]

    def lookup(values: Sequence[int], index: Column) -> Column:
        return from_json(lit(str(list(values))), "array<long>")[index]

    overflow_rank = col("rank") - lookup([0, *used_slots], col("shard") + 1)
    fill_index = when(
        overflow_rank >= 0,
        overflow_rank + lookup([0, *accumulate(overflow)], col("shard") + 1),
    )
    ranked = rank_within_groups(df, ["shard"], ["order", "node"]).withColumn(
        "place", fill_index
    )
    target_shard = size(
        F.filter(lit(free_offsets[1:]), lambda end: end <= col("place"))
    )
    ranked = ranked.withColumn("gap", when(isnotnull("place"), target_shard))
    slot = (
        lookup(used_slots, col("gap")) + col("place") - lookup(free_offsets, col("gap"))
    )
    return ranked.select(
        "row.*", *named(shard=coalesce("gap", "shard"), slot=coalesce(slot, "rank"))
    )
