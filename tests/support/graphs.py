"""In-memory reference implementations for validating the distributed graph and set algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

Edges = Iterable[tuple[Hashable, Hashable]]


def build_adjacency_list(edges: Edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return dict(adjacency)


def compute_hop_distances(adjacency: dict, start: Hashable) -> dict:
    """Return the minimum hop count from ``start`` to each reachable node, including itself."""
    hops, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency.get(node, set()) - hops.keys():
            hops[target] = hops[node] + 1
            queue.append(target)
    return hops


def find_connected_components(nodes: Iterable, edges: Edges) -> dict:
    """Map each node to the set of nodes in its connected component, ignoring edge direction."""
    adjacency = build_adjacency_list(
        pair for a, b in edges for pair in ((a, b), (b, a))
    )
    components = {}
    for node in nodes:
        if node not in components:
            members = set(compute_hop_distances(adjacency, node))
            components |= dict.fromkeys(members, members)
    return components


def find_root_and_depth(parents: dict, node: Hashable) -> tuple:
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return node, depth
        node = parents[node]
    return None, None


def compute_topological_levels(nodes: Iterable, edges: Edges) -> dict:
    """Return the longest path length from each node, omitting nodes that can reach a cycle."""
    dependencies, levels, remaining, level = (
        build_adjacency_list(edges),
        {},
        set(nodes),
        0,
    )
    while ready := {
        node for node in remaining if dependencies.get(node, set()) <= levels.keys()
    }:
        levels |= dict.fromkeys(ready, level)
        remaining, level = remaining - ready, level + 1
    return levels


def compute_page_rank(nodes: set, edges: Edges, iterations: int = 20) -> dict:
    adjacency = build_adjacency_list(edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        contributions = defaultdict(float)
        for node, score in scores.items():
            targets = adjacency.get(node, nodes)
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def compute_recommendations(interactions: set[tuple], top_k: int) -> list[tuple]:
    """Return each owner's top-k recommendations as (owner, rank, item, score, source) rows."""
    owners_by_item = build_adjacency_list((item, owner) for owner, item in interactions)
    rows = []
    for owner, owned_items in build_adjacency_list(interactions).items():
        candidates = sorted(
            min(
                (-jaccard(owners_by_item[item], owners_by_item[source]), item, source)
                for source in owned_items
            )
            for item in owners_by_item.keys() - owned_items
        )
        ranked = enumerate(candidates[:top_k], 1)
        rows += [
            (owner, rank, item, -neg_score, source)
            for rank, (neg_score, item, source) in ranked
            if neg_score
        ]
    return rows
