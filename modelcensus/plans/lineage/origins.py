"""Run, commit and AutoML lineage, plus the full lineage graph as an edge list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from modelcensus import vocabulary as words
from modelcensus.functions.values import ColumnOrName, named, empty_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction.documents import feature_specs
from modelcensus.plans.terms import (
    VERSION_KEY,
    count_dependents,
    count_per_model,
    roll_up_model_counts,
    tag,
)
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import Folder, materialize, resolve_output_folder
from modelcensus.sources.tables import publish


def _edge(
    from_kind: str, from_id: ColumnOrName, to_kind: str, to_id: ColumnOrName
) -> Column:
    fields = named(
        from_kind=lit(from_kind), from_id=from_id, to_kind=lit(to_kind), to_id=to_id
    )
    return struct(*fields)


def _edges_into_run(**ids_by_kind: Column) -> Column:
    """Explode each node kind's array of upstream IDs into edges pointing to the row's run."""

    def build_edges(kind: str, ids: Column) -> Column:
        edges = transform(ids, lambda from_id: _edge(kind, from_id, "run", "run_id"))
        return coalesce(edges, array())

    return inline(
        concat(*(build_edges(kind, ids) for kind, ids in ids_by_kind.items()))
    )


def lineage_edges(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Build the lineage of all versions as a typed edge list, for a catalog or graph tool.

    Edges point from code and data to runs, from runs to versions and from versions to models.
    Writes the ``lineage_edges`` table to ``out``.
    """
    registry = open_registry(spark, source)
    version_id = concat_ws("/", *VERSION_KEY)
    version_edges = array(
        _edge("version", version_id, "model", "name"),
        _edge("run", "run_id", "version", version_id),
    )
    run_edges = _edges_into_run(
        experiment=array("experiment_id"),
        dataset=col("dataset_inputs.name"),
        commit=array(tag(words.COMMIT_TAG)),
        job=array(tag(words.JOB_TAG)),
    )
    run_ids = registry.registered_run_ids
    runs = registry.readable_runs.join(run_ids, "run_id")
    automl_runs = lookup_join(
        runs, _automl_experiments(registry.experiments), "experiment_id", "inner"
    )
    specs = feature_specs(registry.artifacts, run_ids)
    edges = (
        registry.versions.select(inline(version_edges))
        .union(runs.select(run_edges))
        .union(
            automl_runs.select(_edges_into_run(training_table=array("training_table")))
        )
        .union(specs.select(_edges_into_run(feature_table=col("tables"))))
    )
    edges = edges.filter("from_id != '' AND to_id != ''").distinct()
    return publish(edges, resolve_output_folder(spark, out), "lineage_edges")


def shared_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return training runs registered more than once, with their earliest registration."""
    versions = open_registry(spark, source).versions_with_run
    created_at = col("creation_timestamp")
    registration = struct(
        created_at.isNull().alias("undated"), created_at, *VERSION_KEY
    )
    per_model = count_per_model(versions, ["run_id"], earliest=F.min(registration))
    per_run = roll_up_model_counts(per_model, ["run_id"], earliest=F.min("earliest"))
    earliest_cols = named(first_name="earliest.name", first_version="earliest.version")
    shared = per_run.filter("versions > 1")
    return shared.select(
        "run_id", "versions", "models", "production_versions", *earliest_cols
    )


def commit_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the versions and models built from each commit, to assess a code defect's impact."""
    registry = open_registry(spark, source)
    commit_key = ["repo_url", "git_commit"]
    git_cols = named(
        repo_url=empty_if_null(tag(words.REPO_TAG)),
        git_commit=tag(words.COMMIT_TAG),
        branch=tag(words.BRANCH_TAG),
    )
    runs = registry.readable_runs.select("run_id", *git_cols).filter("git_commit != ''")
    runs = materialize(runs.join(registry.registered_run_ids, "run_id"))
    # Pre-aggregate runs by branch so that only distinct branch names are collected.
    branches = collect_list(when(col("branch") != "", col("branch")))
    per_branch = runs.groupBy(*commit_key, "branch").count()
    per_commit = per_branch.groupBy(*commit_key).agg(
        *named(runs=F.sum("count"), branches=sort_array(branches))
    )
    dependent_counts = count_dependents(
        lookup_join(registry.versions, runs, "run_id", "inner"), commit_key
    )
    impact = dependent_counts.join(per_commit, commit_key)
    return impact.select(
        *commit_key, "versions", "models", "runs", "production_models", "branches"
    )


def _automl_experiments(experiments: DataFrame) -> DataFrame:
    training_cols = named(
        training_table=tag(words.AUTOML_TABLE_TAG),
        target_col=empty_if_null(tag(words.AUTOML_TARGET_TAG)),
    )
    return experiments.select("experiment_id", *training_cols).filter(
        "training_table != ''"
    )


def automl_training_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Count AutoML experiments, runs, versions and models per training table and target column."""
    registry = open_registry(spark, source)
    group_keys = ["training_table", "target_col"]
    experiments = _automl_experiments(registry.experiments)
    runs = lookup_join(registry.readable_runs, experiments, "experiment_id", "inner")
    runs = runs.select("run_id", *group_keys)
    versions = lookup_join(registry.versions_with_run, runs, "run_id", "inner")
    count_cols = ["experiments", "runs", "versions", "models", "production_versions"]
    return (
        experiments.groupBy(*group_keys)
        .agg(count("*").alias("experiments"))
        .join(
            runs.groupBy(*group_keys).agg(count("*").alias("runs")), group_keys, "left"
        )
        .join(count_dependents(versions, group_keys), group_keys, "left")
        .select(*group_keys, *count_cols)
        .fillna(0, count_cols)
    )
