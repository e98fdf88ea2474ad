"""Registry inventory and ownership reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    greatest,
    length,
    lit,
    when,
)

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.times import epoch_ms
from modelcensus.functions.values import (
    normalize_account_name,
    is_true,
    named,
    empty_if_null,
    zero_if_null,
    version_number,
)
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import latest_per_group
from modelcensus.plans.terms import (
    count_per_model,
    in_stage,
    stage_name,
    roll_up_model_counts,
    tag,
    join_versions_with_runs,
)
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import materialize


def model_inventory(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.EXPORTED_AT,
    stale_after_days: int = 180,
) -> DataFrame:
    """Return one row per model with version counts by stage, timestamps and a staleness flag."""
    registry = open_registry(spark, source)
    counts = {
        "versions": count("*"),
        "production_versions": count_if(in_stage(words.PRODUCTION)),
        "staging_versions": count_if(in_stage(words.STAGING)),
        "archived_versions": count_if(in_stage(words.ARCHIVED)),
    }
    timestamp_aggs = named(
        first_created_ts=F.min("creation_timestamp"),
        last_activity_ts=F.max(
            greatest("creation_timestamp", "last_updated_timestamp")
        ),
    )
    model_stats = registry.versions.groupBy("name").agg(
        *named(**counts), *timestamp_aggs
    )
    is_fresh = col("last_activity_ts") >= epoch_ms(
        as_of - timedelta(days=stale_after_days)
    )
    inventory = registry.models.select("name").join(model_stats, "name", "left")
    return inventory.fillna(0, list(counts)).withColumn("is_stale", ~is_true(is_fresh))


def latest_version_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest version per model and stage, with its run user, commit and experiment."""
    registry = open_registry(spark, source)
    valid_versions = registry.versions.withColumns(
        {"stage": stage_name(), "version_number": version_number("version")}
    ).filter("version_number IS NOT NULL")
    latest_versions = latest_per_group(
        valid_versions, ["name", "stage"], ["version_number", "version"]
    )
    versions_with_runs = join_versions_with_runs(
        registry.with_tables(model_versions=latest_versions),
        "left",
        experiment_id="experiment_id",
        trained_by=tag(words.USER_TAG),
        git_commit=tag(words.COMMIT_TAG),
    )
    experiment_names = registry.experiments.select(
        "experiment_id", col("name").alias("experiment_name")
    )
    return lookup_join(versions_with_runs, experiment_names, "experiment_id").select(
        "name",
        "stage",
        "version",
        "version_number",
        "trained_by",
        "git_commit",
        "experiment_name",
    )


def owner_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize models by owner, including the number of production models with a sole owner.

    A version's owner is its run's experiment owner, falling back to the run's user. Versions
    with neither are grouped under an empty string.
    """
    registry = open_registry(spark, source)
    user = coalesce(
        normalize_account_name(tag(words.USER_TAG)), normalize_account_name("user_id")
    )
    versions = join_versions_with_runs(
        registry, "left", experiment_id="experiment_id", run_user=user
    )
    experiment_owners = registry.experiments.select(
        "experiment_id", normalize_account_name(tag(words.OWNER_TAG)).alias("lead")
    )
    versions = lookup_join(versions, experiment_owners, "experiment_id")
    versions_with_owner = versions.withColumn(
        "owner", empty_if_null(coalesce("lead", "run_user"))
    )
    owner_model_counts = materialize(count_per_model(versions_with_owner, ["owner"]))

    sole_owner_flags = owner_model_counts.groupBy("name").agg(
        (count("*") == 1).alias("is_sole")
    )
    sole_production_count = count_if(expr("is_sole AND production_versions > 0"))
    ownership = lookup_join(owner_model_counts, sole_owner_flags, "name", "inner")
    portfolio = roll_up_model_counts(
        ownership, ["owner"], sole_production_models=sole_production_count
    )
    return portfolio.drop("production_models")


def artifact_cleanup_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Report artifact storage for runs that no active version references. Nothing is deleted."""
    registry = open_registry(spark, source)
    files = registry.artifacts.select(
        "run_id", "path", zero_if_null(length("content")).alias("size")
    )
    usage = files.distinct().groupBy("run_id")
    usage = usage.agg(*named(files=count("*"), total_bytes=F.sum("size")))
    registered_runs = registry.versions_with_run.groupBy("run_id")
    registered_runs = registered_runs.agg(
        every(in_stage(words.ARCHIVED)).alias("all_archived")
    )
    lifecycle_stage = when(col("fetch_error").isNull(), col("lifecycle_stage"))
    run_states = registry.runs.select("run_id", lifecycle_stage.alias("state")).fillna(
        {"state": "unknown"}
    )
    status_columns = named(
        reason=when(col("all_archived"), "archived_only").otherwise("unregistered"),
        run_state=coalesce("state", lit("missing")),
    )
    return (
        usage.join(registered_runs, "run_id", "left")
        .filter("all_archived IS NOT FALSE")
        .join(run_states, "run_id", "left")
        .select("run_id", *status_columns, "files", "total_bytes")
    )
