"""Tests that k-means with sparse centers matches a dense reference computation."""

import numpy as np

from modelcensus.operators.kmeans import spherical_kmeans
from tests.support.compare import table, values

SCHEMA = "id long, index long, amount double"


def test_assigns_high_dimensional_vectors_to_nearest_center(spark):
    rng = np.random.default_rng(0)
    vectors = rng.random((90, 300)) * (rng.random((90, 300)) < 0.02)
    vectors[:, 0] = 0.1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (row, index * 10**9, vectors[row, index]) for row, index in np.argwhere(vectors)
    ]

    assignments_df, gram_matrix = spherical_kmeans(
        table(spark, rows, SCHEMA), 24, 50, seed=1
    )

    ids, clusters = np.array(values(assignments_df)).T
    assert ids.tolist() == list(range(90))
    centers = np.array([vectors[clusters == cluster].sum(0) for cluster in range(24)])
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    assert (vectors @ centers.T).argmax(1).tolist() == clusters.tolist()
    weighted_centers = centers * np.bincount(clusters)[:, None]
    assert np.allclose(gram_matrix, weighted_centers @ weighted_centers.T)


def test_identical_vectors_share_a_cluster(spark):
    rows = [(vector_id, vector_id % 2, 1.0) for vector_id in range(6)]
    assignments_df, gram_matrix = spherical_kmeans(
        table(spark, rows, SCHEMA), 4, 10, seed=1
    )
    assert (
        len({(vector_id % 2, cluster) for vector_id, cluster in values(assignments_df)})
        == 2
    )
    assert gram_matrix.tolist() == [[9, 0], [0, 9]]
