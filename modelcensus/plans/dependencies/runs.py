"""Parent-child hierarchies of nested runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.values import is_true, named, null_if_empty
from modelcensus.operators.graph import find_roots
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.terms import duration_ms, finite_metric, is_finished, tag
from modelcensus.sources.registry import Source, open_registry


def run_tree_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each nested run to its root run, so that tuning trials roll up to their sweep.

    Root, depth and tree size are null for a run whose parent chain leads into a cycle.
    """
    runs = open_registry(spark, source).readable_runs
    parent_links = runs.select(
        named(node="run_id", parent=null_if_empty(tag(words.PARENT_TAG)))
    )
    run_roots = find_roots(parent_links)
    sizes = run_roots.groupBy("root").agg(count("*").alias("tree_size"))
    hierarchy_cols = named(
        run_id="node", root_run_id="root", depth=col("depth").cast("int")
    )
    return lookup_join(run_roots, sizes, "root").select(*hierarchy_cols, "tree_size")


def sweep_summaries(
    spark: SparkSession, source: Source, *, metric: str = defaults.SCORE_METRIC
) -> DataFrame:
    """Summarize each sweep's trial counts, runtime and best trial, and whether that was registered.

    A sweep is a top-level run, and its trials are the runs nested in it at any depth.
    """
    registry = open_registry(spark, source)
    registered = registry.registered_run_ids.withColumn("is_registered", lit(True))
    trials = (
        run_tree_roots(spark, registry)
        .filter("depth > 0")
        .join(registry.runs, "run_id")
        .join(registered, "run_id", "left")
    )
    score = when(is_finished(), finite_metric(metric))
    sort_key = when(score.isNotNull(), struct(-score, "run_id"))
    aggregates = named(
        trials=count("*"),
        failed_trials=count_if(col("status") == words.FAILED),
        registered_trials=count("is_registered"),
        trial_ms=F.sum(greatest(duration_ms(), lit(0))),
        best_run_id=min_by("run_id", sort_key),
        best_score=F.max(score),
        best_is_registered=min_by(is_true("is_registered"), sort_key),
    )
    return trials.groupBy("root_run_id").agg(*aggregates)
