"""Dependency graphs of versions and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from modelcensus import vocabulary as words
from modelcensus.functions.values import named, zero_if_null
from modelcensus.operators import graph
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.terms import (
    VERSION_KEY,
    dataset_states,
    in_production,
    join_versions_with_runs,
)
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.scratch import materialize

VERSION_URI_PREFIX = "models:/"


def version_dependencies(registry: Registry) -> DataFrame:
    """Return edges from each version to those it was copied from or whose output it was trained on."""
    input_uris = F.filter(
        "dataset_inputs.source", lambda uri: uri.startswith(VERSION_URI_PREFIX)
    )
    versions = join_versions_with_runs(
        registry, "left", read=array_distinct(input_uris)
    )
    uris = array_append(coalesce("read", array()), col("source"))
    references = versions.select(named(src=struct(*VERSION_KEY), uri=explode(uris)))
    version_uri = concat(lit(VERSION_URI_PREFIX), "name", lit("/"), "version")
    uri_lookup = registry.versions.select(
        named(dst=struct(*VERSION_KEY), uri=version_uri)
    )
    references = references.filter(col("uri").startswith(VERSION_URI_PREFIX))
    return lookup_join(references, uri_lookup, "uri", "inner").select("src", "dst")


def model_dependencies(registry: Registry) -> DataFrame:
    """Return distinct edges from each model to the other models that its versions depend on."""
    edges = version_dependencies(registry).select(named(src="src.name", dst="dst.name"))
    return materialize(edges.filter("src != dst").distinct())


def _model_nodes(registry: Registry) -> DataFrame:
    return registry.versions.select(named(node="name")).distinct()


def _with_ancestor_details(registry: Registry, paths: DataFrame) -> DataFrame:
    stages = registry.versions.select(
        named(dst=struct(*VERSION_KEY), stage="current_stage")
    )
    ancestor_cols = named(ancestor_name="dst.name", ancestor_version="dst.version")
    return lookup_join(paths, stages, "dst", "inner").select(
        "src.*", *ancestor_cols, "hops", *named(ancestor_stage="stage")
    )


def version_ancestry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions that each version was copied from or trained on, directly or transitively."""
    registry = open_registry(spark, source)
    return _with_ancestor_details(
        registry, graph.all_pairs_shortest_paths(version_dependencies(registry))
    )


def retired_upstream_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Find production versions with archived ancestors, which must not be deleted before them."""
    registry = open_registry(spark, source)
    production_versions = registry.versions.filter(in_production()).select(
        named(src=struct(*VERSION_KEY))
    )
    paths = graph.shortest_paths_from(
        production_versions, version_dependencies(registry)
    )
    archived = _with_ancestor_details(registry, paths).filter(
        col("ancestor_stage") == words.ARCHIVED
    )
    nearest = F.min(struct("hops", "ancestor_name", "ancestor_version"))
    per_version = archived.groupBy(*VERSION_KEY).agg(
        *named(archived_ancestors=count("*"), nearest=nearest)
    )
    return per_version.select(*VERSION_KEY, "archived_ancestors", "nearest.*")


def model_criticality(
    spark: SparkSession, source: Source, *, iterations: int = 20
) -> DataFrame:
    """Score each model's criticality as its PageRank in the model dependency graph."""
    registry = open_registry(spark, source)
    edges = model_dependencies(registry)
    scores = graph.page_rank(_model_nodes(registry), edges, iterations)
    ranked = scores.join(edges.groupBy(named(node="dst")).count(), "node", "left")
    return ranked.select(*named(name="node", dependents=zero_if_null("count")), "score")


def retrain_order(spark: SparkSession, source: Source) -> DataFrame:
    """Topologically sort models into waves, so that each is retrained after all its dependencies.

    A model in a dependency cycle, or downstream of one, is ``blocked`` and has no wave.
    """
    registry = open_registry(spark, source)
    edges = model_dependencies(registry)
    path_lengths = graph.longest_paths(edges).join(edges.groupBy("src").count(), "src")
    wave = when(col("count").isNull(), 0).otherwise(col("length")).cast("int")
    models = _model_nodes(registry).join(
        path_lengths.withColumnRenamed("src", "node"), "node", "left"
    )
    return models.select(
        named(
            name="node", needs=zero_if_null("count"), wave=wave, blocked=wave.isNull()
        )
    )


def _build_star_edges(members: DataFrame, keys: list[str]) -> DataFrame:
    """Link each ``name`` to its group's minimum, connecting the group with a linear number of edges."""
    min_names = members.groupBy(*keys).agg(F.min("name").alias("dst"))
    return lookup_join(members, min_names, keys, "inner").select(
        *named(src="name"), "dst"
    )


def model_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group models connected by shared runs or training data, so they can be migrated together.

    Each family is a connected component, identified by its smallest model name.
    """
    registry = open_registry(spark, source)
    run_models = registry.versions_with_run.select("run_id", "name")
    # Models that share a run are already connected, so one representative covers the run's datasets.
    representatives = run_models.groupBy("run_id").agg(F.min("name").alias("name"))
    run_datasets = registry.readable_runs.select(
        "run_id", dataset_states().alias("states")
    )
    dataset_models = representatives.join(run_datasets, "run_id").select(
        "name", inline("states")
    )
    edges = _build_star_edges(run_models, ["run_id"])
    edges = edges.union(_build_star_edges(dataset_models, ["dataset_name", "digest"]))
    members = _model_nodes(registry).join(
        graph.connected_components(edges), "node", "left"
    )
    members = members.select(named(name="node", family=coalesce("component", "node")))
    sizes = members.groupBy("family").agg(count("*").alias("family_size"))
    return lookup_join(members, sizes, "family", "inner").select(
        "name", "family", "family_size"
    )
