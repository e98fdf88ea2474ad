"""Training workload analysis: duplicate runs, scheduled jobs and cluster load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    map_entries,
    min_by,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.collections import has_items
from modelcensus.functions.times import epoch_ms
from modelcensus.functions.values import is_non_empty, is_true, named
from modelcensus.operators.median import exact_median
from modelcensus.operators.running import (
    preceding_sum,
    previous_non_null,
    with_running_aggregates,
)
from modelcensus.plans.terms import duration_ms, finite_metric, is_finished, tag
from modelcensus.sources.registry import Source, open_registry


def duplicate_training_runs(
    spark: SparkSession, source: Source, *, metric: str = defaults.SCORE_METRIC
) -> DataFrame:
    """Report wasted time and score spread for runs with the same commit, params and inputs.

    Grouping uses a SHA-256 hash of the params and inputs to avoid shuffling their full values.
    """
    commit = tag(words.COMMIT_TAG)
    runs = open_registry(spark, source).readable_runs.filter(
        is_finished()
        & is_non_empty(commit)
        & has_items("params")
        & has_items("dataset_inputs")
    )
    inputs = transform(
        "dataset_inputs", lambda entry: array(entry["name"], entry["digest"])
    )
    run_config = named(
        params=sort_array(map_entries("params")),
        inputs=sort_array(array_distinct(inputs)),
    )
    config_hash = unhex(sha2(to_json(struct(*run_config)), 256))
    duration = greatest(duration_ms(), lit(0))
    start = col("start_time")
    score = finite_metric(metric)
    groups = runs.groupBy(named(git_commit=commit, recipe=config_hash)).agg(
        *named(
            original=F.min(
                struct(start.isNull(), start, "run_id", duration.alias("spent"))
            ),
            runs=count("*"),
            spent=F.sum(duration),
            score_spread=F.max(score) - F.min(score),
        )
    )
    return groups.filter("runs > 1").select(
        col("original.run_id").alias("first_run_id"),
        "git_commit",
        "runs",
        (col("spent") - col("original.spent")).alias("wasted_ms"),
        "score_spread",
    )


def job_retraining_cadence(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.EXPORTED_AT,
    overdue_after_gaps: float = 3.0,
) -> DataFrame:
    """Compute the retraining interval, failure count and overdue status of each scheduled job.

    A job execution may start several runs and counts as failed if any of them failed.
    """
    execution_keys = named(job_id=tag(words.JOB_TAG), job_run_id=tag(words.JOB_RUN_TAG))
    runs = open_registry(spark, source).readable_runs.select(
        "start_time", "status", *execution_keys
    )
    executions = (
        runs.filter("job_id != '' AND job_run_id != '' AND start_time IS NOT NULL")
        .groupBy("job_id", "job_run_id")
        .agg(
            *named(
                started=F.min("start_time"),
                failed=bool_or(col("status") == words.FAILED),
            )
        )
    )
    executions = with_running_aggregates(
        executions,
        ["job_id"],
        ["started", "job_run_id"],
        last_started=previous_non_null("started"),
    ).withColumn("gap", col("started") - col("last_started"))
    aggregates = {
        "executions": count("*"),
        "failed_executions": count_if("failed"),
        "last_start_ts": F.max("started"),
    }
    jobs = executions.groupBy("job_id").agg(
        *named(**aggregates, max_gap_ms=F.max("gap"))
    )
    medians = exact_median(executions, ["job_id"], "gap", "median_gap_ms")
    idle_ms = epoch_ms(as_of) - col("last_start_ts")
    is_overdue = is_true(idle_ms > overdue_after_gaps * col("median_gap_ms")).alias(
        "overdue"
    )
    cadence = jobs.join(medians, "job_id", "left")
    return cadence.select(
        "job_id", *aggregates, "median_gap_ms", "max_gap_ms", is_overdue
    )


def cluster_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total run time, busy time and peak run concurrency per compute cluster.

    A sweep line over start and end events tracks the active run count, avoiding a self-join.
    """
    registry = open_registry(spark, source)
    runs = registry.readable_runs.withColumn("cluster_id", tag(words.CLUSTER_TAG))
    events = runs.filter("cluster_id != '' AND end_time > start_time").select(
        "cluster_id", expr("stack(2, start_time, 1, end_time, -1)").alias("at", "step")
    )
    deltas = events.groupBy("cluster_id", "at").agg(
        *named(change=F.sum("step"), starts=count_if(col("step") > 0))
    )
    timeline = with_running_aggregates(
        deltas,
        ["cluster_id"],
        ["at"],
        active=preceding_sum("change"),
        since=previous_non_null("at"),
    )
    elapsed_ms = col("at") - col("since")
    active_before = col("active")
    active_after = active_before + col("change")
    aggregates = named(
        runs=F.sum("starts"),
        run_ms=F.sum(active_before * elapsed_ms),
        busy_ms=F.sum(when(active_before > 0, elapsed_ms)),
        peak_runs=F.max(active_after),
        peak_ts=min_by("at", struct(-active_after, "at")),
    )
    return timeline.groupBy("cluster_id").agg(*aggregates)
