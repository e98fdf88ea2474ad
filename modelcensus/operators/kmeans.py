"""Spherical k-means for sparse vectors with too many dimensions for dense centroids.

Centroids are stored as a table with one row per cluster and used dimension, so they are never
larger than the vectors. Each block of vectors is joined to the centroid values for its dimensions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from modelcensus.functions.values import named
from modelcensus.sources.scratch import materialize

# Approximate number of sparse vector entries processed per task.
BLOCK_ENTRIES = 2**20

SEEDING_STEPS = 4

# A vector within this distance of a centroid is treated as equal to it.
COSINE_DISTANCE_EPSILON = 1e-9


def spherical_kmeans(
    entries: DataFrame, num_clusters: int, max_iterations: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster one or more unit vectors, given as rows of ``id``, ``index`` and ``amount``.

    Return the ``cluster`` of each ``id`` and the pairwise dot products of the centroids, each
    scaled so its norm equals its cluster size. Clusters are numbered from 0, and none is empty.
    """
    sorted_entries = sort_array(collect_list(struct("index", "amount"))).alias(
        "entries"
    )
    vectors = materialize(entries.groupBy("id").agg(sorted_entries))
    (num_entries,) = vectors.agg(F.sum(size("entries"))).first()
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(num_entries / BLOCK_ENTRIES))
    vectors = vectors.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    block_dims = vectors.select("block", explode("entries.index").alias("index"))
    block_dims = materialize(block_dims.distinct())

    def assign_clusters(members: DataFrame) -> DataFrame:
        return materialize(
            _assign_nearest_cluster(
                vectors,
                block_dims.join(_compute_centroids(members), "index"),
                num_blocks,
            )
        )

    assigned = vectors.withColumn("distance", lit(1.0))
    seeds = None
    for step in range(1, SEEDING_STEPS + 1):
        num_seeds = 0 if seeds is None else seeds.count()
        sample_size = math.ceil(num_clusters * step / SEEDING_STEPS) - num_seeds
        sampled = materialize(
            _sample_initial_centroids(assigned, sample_size, num_seeds, seed)
        )
        seeds = sampled if seeds is None else seeds.union(sampled)
        assigned = assign_clusters(seeds)
    for _ in range(max_iterations):
        previous = assigned
        assigned = assign_clusters(assigned)
        if (
            assigned.select("id", "cluster")
            .join(previous, ["id", "cluster"], "anti")
            .isEmpty()
        ):
            break
    nonempty_ids, sizes = zip(
        *sorted(assigned.groupBy("cluster").count().collect()), strict=True
    )
    cluster_id = (
        array_position(lit(np.array(nonempty_ids, np.int32)), col("cluster")) - 1
    )
    assigned = assigned.withColumn("cluster", cluster_id.cast("int"))
    similarities = _centroid_similarities(
        _compute_centroids(assigned).repartition(num_blocks, "index"), len(sizes)
    )
    return assigned.select("id", "cluster"), similarities * np.outer(sizes, sizes)


def _sample_initial_centroids(
    assigned: DataFrame, sample_size: int, first_id: int, seed: int
) -> DataFrame:
    """Sample distinct vectors, weighted by distance, as centroids numbered from ``first_id``."""
    uniform = (pmod(xxhash64("id", lit(seed), lit(first_id)), lit(2**52)) + 1) / 2**52
    candidates = assigned.filter(col("distance") > COSINE_DISTANCE_EPSILON)
    sampling_keys = candidates.groupBy("entries").agg(
        F.min(-log(uniform) / col("distance")).alias("turn")
    )
    sampled = sampling_keys.orderBy("turn", "entries").limit(sample_size).coalesce(1)
    cluster_id = (first_id + monotonically_increasing_id()).cast("int")
    return sampled.select(cluster_id.alias("cluster"), "entries")


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute unit-norm centroids as a ``centers`` list of ``{cluster, amount}`` per ``index``."""
    sums = members.select("cluster", inline("entries")).groupBy("cluster", "index")
    sums = sums.agg(F.sum("amount").alias("amount"))
    norms = sums.groupBy("cluster").agg(sqrt(F.sum(col("amount") ** 2)).alias("length"))
    centroid_entry = struct("cluster", *named(amount=expr("amount / length")))
    with_norms = sums.join(broadcast(norms), "cluster")
    return with_norms.groupBy("index").agg(
        collect_list(centroid_entry).alias("centers")
    )


def _assign_nearest_cluster(
    vectors: DataFrame, centroids: DataFrame, num_blocks: int
) -> DataFrame:
    """Add each vector's nearest ``cluster`` and its ``distance``, given the centroids per block."""

    def assign_block(block: pa.Table, block_centroids: pa.Table) -> pa.Table:
        def to_csr_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
            combined = lists.combine_chunks()
            offsets = np.append(0, combined.value_lengths().to_numpy().cumsum())
            return [
                offsets,
                *(field.to_numpy() for field in combined.flatten().flatten()),
            ]

        block_centroids = block_centroids.sort_by("index")
        offsets, indices, values = to_csr_arrays(block["entries"])
        starts, cluster_ids, weights = to_csr_arrays(block_centroids["centers"])
        dim_positions = np.searchsorted(block_centroids["index"].to_numpy(), indices)
        dim_positions[
            np.append(block_centroids["index"].to_numpy(), -1)[dim_positions] != indices
        ] = len(block_centroids)
        counts = np.append(np.diff(starts), 0)
        num_clusters = cluster_ids.max(initial=0) + 1

        # Dense matrix multiplication is faster for dimensions used by many centroids.
        is_dense = 8 * counts > num_clusters
        dense_rows = is_dense.cumsum() - 1
        matrix = np.zeros((is_dense.sum(), num_clusters))
        is_dense_entry = is_dense.repeat(counts)
        matrix[
            dense_rows.repeat(counts)[is_dense_entry], cluster_ids[is_dense_entry]
        ] = weights[is_dense_entry]

        nearest = np.zeros(len(block), np.int32)
        distances = np.zeros(len(block))
        for row, span in enumerate(map(slice, offsets, offsets[1:])):
            row_dims = dim_positions[span]
            row_values = values[span]
            dense_mask = is_dense[row_dims]
            similarities = (
                row_values[dense_mask] @ matrix[dense_rows[row_dims[dense_mask]]]
            )
            sparse_counts = np.where(dense_mask, 0, counts[row_dims])
            ends = sparse_counts.cumsum()
            positions = np.arange(ends[-1]) + (
                starts[row_dims] + sparse_counts - ends
            ).repeat(sparse_counts)
            similarities += np.bincount(
                cluster_ids[positions],
                weights[positions] * row_values.repeat(sparse_counts),
                num_clusters,
            )
            nearest[row] = similarities.argmax()
            distances[row] = 1 - similarities[nearest[row]]
        return block.append_column("cluster", [nearest]).append_column(
            "distance", [distances]
        )

    output_cols = {
        "cluster": lit(None).cast("int"),
        "distance": lit(None).cast("double"),
    }
    keyed_centroids = centroids.select(col("block").alias("home"), "index", "centers")
    by_block = vectors.repartitionById(num_blocks, "block").groupBy("block")
    cogrouped = by_block.cogroup(
        keyed_centroids.repartitionById(num_blocks, "home").groupBy("home")
    )
    return cogrouped.applyInArrow(assign_block, vectors.withColumns(output_cols).schema)


def _centroid_similarities(centroids: DataFrame, num_clusters: int) -> np.ndarray:
    """Compute pairwise centroid cosine similarities by summing per-partition dot products."""

    def compute_partial_dot_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_clusters, num_clusters))
        for batch in batches:
            offsets = np.append(0, batch["centers"].value_lengths().to_numpy().cumsum())
            cluster_ids, values = (
                field.to_numpy() for field in batch["centers"].flatten().flatten()
            )
            for span in map(slice, offsets, offsets[1:]):
                sums[cluster_ids[span, None], cluster_ids[span]] += (
                    values[span, None] * values[span]
                )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "cosine": sums.ravel()[flat_indices]}
        )

    partial_sums = centroids.mapInArrow(
        compute_partial_dot_products, "cell long, cosine double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("cosine").alias("cosine")).toArrow()
    similarities = np.zeros((num_clusters, num_clusters))
    similarities.flat[totals["cell"].to_numpy()] = totals["cosine"].to_numpy()
    return similarities
