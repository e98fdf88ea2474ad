"""Ingest run responses from the registry service and use them to backfill an export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    map_concat,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.collections import item_count, diff_maps, prefix_keys
from modelcensus.functions.values import named, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import latest_per_group
from modelcensus.plans.terms import VERSION_KEY, finite_metric, tag
from modelcensus.sources.files import join_path
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.responses import HTTP_NOT_FOUND, parse_fetches
from modelcensus.sources.schemas import RUN_INFO
from modelcensus.sources.scratch import Folder, materialize, resolve_output_folder
from modelcensus.sources.tables import KeyedTable, publish

FETCH_ORDER = ["fetched_at", "fetch_id"]


def get_latest_valid_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Return each run's latest valid ``fetch_id`` and ``run``, ignoring later invalid fetches."""
    valid_fetches = parsed_fetches.filter("problem IS NULL").select(
        "run_id", *FETCH_ORDER, "run"
    )
    return latest_per_group(valid_fetches, ["run_id"], FETCH_ORDER).drop("fetched_at")


def run_fetches_ingest(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Parse raw run responses into a typed runs table and return a summary of each run.

    Writes two tables to ``out``: ``fetched_runs``, with the latest valid response per run, and
    ``quarantined_fetches``, with every invalid response and its rejection reason.
    """
    output_folder = resolve_output_folder(spark, out)
    parsed_fetches = parse_fetches(open_registry(spark, source).fetches)
    is_invalid = col("problem").isNotNull()
    parsed_fetches = materialize(
        parsed_fetches.withColumn("body", when(is_invalid, col("body")))
    )
    rejected = (
        parsed_fetches.filter(is_invalid).drop("run").dropDuplicates(["fetch_id"])
    )
    publish(rejected, output_folder, "quarantined_fetches")

    latest_fetches = materialize(
        get_latest_valid_fetches(parsed_fetches).select("fetch_id", "run.*")
    )
    publish(latest_fetches.drop("fetch_id"), output_folder, "fetched_runs")
    summary_columns = named(
        run_user=tag(words.USER_TAG),
        val_score=finite_metric(defaults.SCORE_METRIC),
        tag_count=item_count("tags"),
        param_count=item_count("params"),
        metric_count=item_count("metrics"),
        input_count=item_count("dataset_inputs"),
    )
    return latest_fetches.select(
        "run_id",
        "fetch_id",
        "experiment_id",
        "status",
        "start_time",
        "end_time",
        *summary_columns,
    )


def _flatten_run_fields() -> Column:
    """Flatten a run's attributes, tags, params and metrics into a map of field name to string."""
    attribute_values = array(*(col(name).cast("string") for name in RUN_INFO.names))
    prefixed_maps = (
        prefix_keys(col(f"{kind}s").cast("map<string,string>"), f"{kind}:")
        for kind in ("tag", "param", "metric")
    )
    return map_concat(
        map_from_arrays(lit(RUN_INFO.names), attribute_values), *prefixed_maps
    )


def run_refetch_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff refetched runs against the export field by field to find stale report values."""
    registry = open_registry(spark, source)
    fetched_runs = get_latest_valid_fetches(parse_fetches(registry.fetches)).select(
        "fetch_id", "run.*"
    )
    exported_runs = registry.readable_runs.select(
        "run_id", _flatten_run_fields().alias("old")
    )
    joined = fetched_runs.select(
        "run_id", "fetch_id", _flatten_run_fields().alias("new")
    ).join(exported_runs, "run_id")
    changes = joined.select("run_id", "fetch_id", inline(diff_maps("old", "new")))
    return changes.withColumnRenamed("key", "field")


def _repair_outcomes(registry: Registry) -> DataFrame:
    """Return the refetch outcome for each registered run missing from the export."""
    missing_runs = registry.registered_run_ids.join(
        registry.readable_runs, "run_id", "anti"
    )
    fetches = lookup_join(registry.fetches, missing_runs, "run_id", "semi")
    attempts = fetches.groupBy("run_id").agg(
        count_distinct("fetch_id").alias("attempts"),
        max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
    )
    outcome = (
        when(col("run").isNotNull(), "repaired")
        .when(col("attempts").isNull(), "not_retried")
        .when(col("last_status") == HTTP_NOT_FOUND, "gone")
        .otherwise("failing")
    )
    return (
        missing_runs.join(attempts, "run_id", "left")
        .join(get_latest_valid_fetches(parse_fetches(fetches)), "run_id", "left")
        .select(
            "run_id", "run", *named(outcome=outcome, attempts=zero_if_null("attempts"))
        )
    )


def failed_run_repair(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Repair versions whose run lookup failed, and flag runs that are not found or need a retry.

    Writes two tables to ``out``: the keyed table ``runs``, a copy of the exported runs with the
    repaired runs upserted, and ``runs_to_retry``.
    """
    registry = open_registry(spark, source)
    output_folder = resolve_output_folder(spark, out)
    outcomes = materialize(_repair_outcomes(registry))

    runs_table = KeyedTable(spark, join_path(output_folder, "runs"), ["run_id"])
    runs_table.seed(registry.runs)
    runs_table.replace_keys(outcomes.filter("outcome = 'repaired'").select("run.*"))
    runs_to_retry = outcomes.filter("outcome IN ('failing', 'not_retried')").select(
        "run_id"
    )
    publish(runs_to_retry, output_folder, "runs_to_retry")

    experiment_names = registry.experiments.select(
        "experiment_id", col("name").alias("experiment_name")
    )
    run_details = outcomes.select(
        "*", "run.experiment_id", *named(run_status="run.status")
    )
    run_details = lookup_join(
        run_details.drop("run"), experiment_names, "experiment_id"
    )
    output_columns = [
        "run_id",
        "outcome",
        "attempts",
        "run_status",
        "experiment_id",
        "experiment_name",
    ]
    return lookup_join(registry.versions, run_details, "run_id", "inner").select(
        *VERSION_KEY, *output_columns
    )
