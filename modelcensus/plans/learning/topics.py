"""Cluster models into topics."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    transform,
)

from modelcensus.functions.values import ColumnOrName, named
from modelcensus.functions.vectors import sparse_vector
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.kmeans import spherical_kmeans
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.operators.running import preceding_count, with_running_aggregates
from modelcensus.plans.extraction.documents import FEATURE_SPEC, MANIFEST, column_names
from modelcensus.plans.extraction.history import last_logged_model
from modelcensus.plans.extraction.lineage import (
    get_runs_with_documents,
    resolved_flavors,
)
from modelcensus.plans.terms import dataset_names
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.scratch import materialize

# IDF weight of a term found in every model. Nonzero because cosine is undefined for zero vectors.
MIN_WEIGHT = 0.01

# Spark ML's KMeans keeps many dense copies of its centroids in one process. If the centroid
# matrix has more elements than this, it is stored in a sparse table instead.
DENSE_VALUES = 2**21

# Merging compares centroids pairwise. A matrix larger than this is rejected, not truncated.
CENTER_VALUES = 2**27

CLUSTERS_PER_TOPIC = 2
KMEANS_ITERATIONS = 10
TERMS_PER_LABEL = 5


def extract_model_terms(registry: Registry) -> DataFrame:
    """Return each model's distinct terms as ``trait``, e.g. ``column:age`` or ``dataset:orders``."""

    def prefix_values(prefix: str, values: ColumnOrName) -> Column:
        non_null_values = array_compact(coalesce(values, array()))
        return transform(
            non_null_values, lambda value: concat(lit(f"{prefix}:"), value)
        )

    terms = concat(
        prefix_values("column", column_names("manifest.signature_inputs")),
        prefix_values("feature_table", "spec.tables"),
        prefix_values("dataset", "datasets"),
        prefix_values("flavor", resolved_flavors()),
    )
    fields = {"logged": last_logged_model(), "datasets": dataset_names()}
    runs = get_runs_with_documents(registry, fields, MANIFEST, FEATURE_SPEC)
    run_terms = runs.select("run_id", terms.alias("traits"))
    versions = lookup_join(registry.versions, run_terms, "run_id", "inner")
    return versions.select("name", explode("traits").alias("trait")).distinct()


def _merge_clusters(gram_matrix: np.ndarray, topics: int) -> list[int]:
    """Merge clusters agglomeratively and return the topic index of each original cluster.

    ``gram_matrix`` holds the dot products of the clusters' vector sums. The more similar vectors
    are, the larger the norm of their sum, so each step merges the pair with the smallest loss
    of norm. Only one row and one column of the loss matrix are recomputed per merge.
    """
    gram_matrix, labels = gram_matrix.copy(), np.arange(len(gram_matrix))

    def compute_merge_losses(cluster: int) -> np.ndarray:
        squared_norms = gram_matrix.diagonal()
        merged_norms = np.sqrt(
            squared_norms + squared_norms[cluster] + 2 * gram_matrix[cluster]
        )
        is_candidate = (labels == np.arange(len(labels))) & (labels != cluster)
        return np.where(
            is_candidate,
            np.sqrt(squared_norms) + np.sqrt(squared_norms[cluster]) - merged_norms,
            np.inf,
        )

    losses = np.array([compute_merge_losses(cluster) for cluster in labels])
    for _ in range(len(labels) - topics):
        target, source = np.unravel_index(losses.argmin(), losses.shape)
        gram_matrix[target] += gram_matrix[source]
        gram_matrix[:, target] += gram_matrix[:, source]
        labels[labels == source] = target
        losses[source] = losses[:, source] = np.inf
        losses[target] = losses[:, target] = compute_merge_losses(target)
    return np.unique(labels, return_inverse=True)[1].tolist()


def _tf_idf(shared_terms: DataFrame, num_models: int) -> DataFrame:
    """Add each term's TF-IDF weight as ``amount``, L2-normalized per model."""
    weighted = shared_terms.withColumn(
        "rarity", log(num_models / col("holders")) + MIN_WEIGHT
    )
    norms = weighted.groupBy("name").agg(
        sqrt(F.sum(col("rarity") ** 2)).alias("length")
    )
    return lookup_join(weighted, norms, "name").withColumn(
        "amount", expr("rarity / length")
    )


def _cluster_dense_vectors(
    weights: DataFrame, num_features: int, num_clusters: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster like ``spherical_kmeans`` using Spark ML, in far fewer steps for small centroids."""
    vector = sparse_vector(num_features, collect_list(struct("index", "amount")))
    vectors = weights.groupBy("name").agg(vector.alias("features"))
    vectors = materialize(vectors.sortWithinPartitions("name"))
    kmeans = KMeans(
        k=num_clusters, distanceMeasure="cosine", maxIter=KMEANS_ITERATIONS, seed=seed
    )
    model = kmeans.fit(vectors)
    centroids = np.array(model.clusterCenters())
    cluster_sums = (
        centroids * np.array(model.summary.clusterSizes[: len(centroids)])[:, None]
    )
    return (
        model.transform(vectors).select(named(id="name", cluster="prediction")),
        cluster_sums @ cluster_sums.T,
    )


def _assign_topics(
    weights: DataFrame, num_features: int, topics: int, seed: int
) -> DataFrame:
    """Assign a ``topic`` to each model using k-means with cosine distance.

    Euclidean distance would assign most models to a single centroid near the origin. K-means also
    tends to get stuck in local optima that combine two topics and split a third, so this
    over-clusters first and then merges the centroids.
    """
    if topics < 2:
        return weights.select("name", lit(0).alias("topic")).distinct()
    num_clusters = CLUSTERS_PER_TOPIC * topics
    if num_clusters * num_clusters > CENTER_VALUES:
        raise ValueError(f"{topics} topics are too many to compare; use fewer topics")
    if num_clusters * num_features <= DENSE_VALUES:
        assignments, gram_matrix = _cluster_dense_vectors(
            weights, num_features, num_clusters, seed
        )
    else:
        entries = weights.select(*named(id="name"), "index", "amount").dropna()
        assignments, gram_matrix = spherical_kmeans(
            entries, num_clusters, KMEANS_ITERATIONS, seed
        )
    topic = lit(_merge_clusters(gram_matrix, topics))[col("cluster")]
    return materialize(assignments.select(named(name="id", topic=topic)))


def _describe_topics(assignments: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each topic's size, cohesion and top terms (frequent in it and rare elsewhere)."""
    topic_terms = lookup_join(weights, assignments, "name", "inner").groupBy(
        "topic", "trait", "holders"
    )
    topic_terms = topic_terms.agg(*named(count=count("*"), amount=F.sum("amount")))
    relevance = col("count") * col("count") / col("holders")
    label = sort_array(collect_list(struct("place", "trait")))["trait"]
    top_terms = top_n_per_group(
        topic_terms, ["topic"], [relevance.desc(), "trait"], TERMS_PER_LABEL
    )
    norms = topic_terms.groupBy("topic").agg(
        sqrt(F.sum(col("amount") ** 2)).alias("length")
    )
    topic_stats = (
        assignments.groupBy("topic")
        .agg(count("*").alias("topic_size"))
        .join(norms, "topic")
    )
    topic_stats = topic_stats.withColumn(
        "topic_cohesion", col("length") / col("topic_size")
    )
    return topic_stats.join(
        top_terms.groupBy("topic").agg(label.alias("topic_traits")), "topic"
    )


def model_topic_clusters(
    spark: SparkSession, source: Source, *, topics: int | None = None, seed: int = 1
) -> DataFrame:
    """Cluster models by their input columns, feature tables, datasets and flavors, for browsing.

    Every model with a version gets a row; its ``topic`` is null if it shares no trait with
    another. Each shared trait is a dimension of its own. The number of topics is the square root
    of half the models unless it is given; one too large for memory is an error. ``topic_cohesion``
    is the mean cosine of a topic's models to its center: 1 if they are all alike.
    """
    registry = open_registry(spark, source)
    terms = materialize(extract_model_terms(registry))
    doc_frequencies = (
        terms.groupBy("trait").agg(count("*").alias("holders")).filter("holders > 1")
    )
    vocabulary = with_running_aggregates(
        doc_frequencies, [], ["trait"], index=preceding_count()
    )
    shared_terms = materialize(lookup_join(terms, vocabulary, "trait", "inner"))
    num_models, num_features = shared_terms.agg(
        *map(count_distinct, ("name", "trait"))
    ).first()
    weights = _tf_idf(shared_terms, num_models)
    num_topics = min(topics or math.isqrt(num_models // 2), num_models)
    assignments = _assign_topics(weights, num_features, num_topics, seed)
    models = (
        registry.versions.select("name").distinct().join(assignments, "name", "left")
    )
    model_topics = lookup_join(models, _describe_topics(assignments, weights), "topic")
    return model_topics.select(
        "name", "topic", "topic_size", "topic_traits", "topic_cohesion"
    )
