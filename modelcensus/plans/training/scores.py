"""Metric comparisons between an experiment's runs. NaN and infinite values are always excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    floor,
    log2,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from modelcensus import defaults
from modelcensus.functions.values import (
    finite_or_null,
    named,
    zero_if_null,
    parse_number,
)
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.median import exact_median
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.operators.running import earlier_min, with_running_aggregates
from modelcensus.plans.terms import (
    VERSION_KEY,
    finite_metric,
    in_production,
    is_finished,
    join_versions_with_runs,
)
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.scratch import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# A correlation this close to 0 is floating-point noise.
CORRELATION_EPSILON = 1e-9


def finished_runs(registry: Registry) -> DataFrame:
    """Return the readable runs that completed and belong to an experiment."""
    return registry.readable_runs.filter(
        is_finished() & F.col("experiment_id").isNotNull()
    )


def scored_runs(registry: Registry, metric: str) -> DataFrame:
    """Return the ``finished_runs`` that have the metric, with its value as ``val_score``."""
    runs = finished_runs(registry).withColumn("val_score", finite_metric(metric))
    return runs.filter("val_score IS NOT NULL")


def _active_scored_runs(registry: Registry, metric: str) -> DataFrame:
    return scored_runs(registry, metric).filter("lifecycle_stage = 'active'")


def experiment_leaderboard(
    spark: SparkSession,
    source: Source,
    *,
    metric: str = defaults.SCORE_METRIC,
    places: int = 3,
) -> DataFrame:
    """Return each experiment's top runs with registration counts, breaking ties by earliest start."""
    registry = open_registry(spark, source)
    order_by = [desc("val_score"), asc_nulls_last("start_time"), "run_id"]
    top_runs = top_n_per_group(
        _active_scored_runs(registry, metric), ["experiment_id"], order_by, places
    )
    registration_counts = registry.versions_with_run.groupBy("run_id").count()
    return top_runs.join(registration_counts, "run_id", "left").select(
        "experiment_id",
        "place",
        "run_id",
        "val_score",
        zero_if_null("count").alias("versions"),
    )


def better_run_available(
    spark: SparkSession, source: Source, *, metric: str = defaults.SCORE_METRIC
) -> DataFrame:
    """Find production versions whose experiment already had a better run at registration time.

    To avoid joining every version to every candidate run, both are unioned into one timeline per
    experiment, and a running aggregate tracks the best run so far.
    """
    registry = open_registry(spark, source)
    rank_key = struct(
        (-F.col("val_score")).alias("deficit"), "end_time", "run_id", "val_score"
    )
    ended_runs = _active_scored_runs(registry, metric).filter("end_time IS NOT NULL")
    candidates = ended_runs.select(
        "experiment_id", "run_id", *named(at="end_time", standing=rank_key)
    )
    prod_versions = join_versions_with_runs(
        registry,
        "inner",
        experiment_id="experiment_id",
        val_score=finite_metric(metric),
    ).filter(in_production())
    registrations = prod_versions.select(
        *VERSION_KEY,
        "experiment_id",
        "run_id",
        "val_score",
        *named(at="creation_timestamp"),
    ).dropna()
    # Candidate runs have a null name, so they sort before registrations with the same timestamp.
    timeline = with_running_aggregates(
        candidates.unionByName(registrations, allowMissingColumns=True),
        ["experiment_id"],
        ["at", *VERSION_KEY, "run_id"],
        best=earlier_min("standing"),
    )
    best_run_cols = named(best_run_id="best.run_id", best_score="best.val_score")
    outperformed = timeline.filter("best.val_score > val_score")
    return outperformed.select(*VERSION_KEY, "run_id", "val_score", *best_run_cols)


def metric_outliers(
    spark: SparkSession, source: Source, *, min_values: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Find runs with outlier metrics within their experiment, a sign of data leakage or a bug.

    Uses a z-score based on the median absolute deviation (MAD), which is robust to outliers.
    """
    group_keys = ["experiment_id", "metric"]
    metric_values = finished_runs(open_registry(spark, source)).select(
        "run_id", "experiment_id", explode("metrics").alias("metric", "metric_value")
    )
    metric_values = metric_values.filter(finite_or_null("metric_value").isNotNull())
    medians = exact_median(
        metric_values, group_keys, "metric_value", "median", min_values
    )
    with_median = materialize(lookup_join(metric_values, medians, group_keys, "inner"))
    deviation = F.col("metric_value") - F.col("median")
    mads = exact_median(
        with_median.withColumn("gap", F.abs(deviation)), group_keys, "gap", "mad"
    )
    robust_z = try_divide(deviation, MAD_TO_SIGMA * F.col("mad")).alias("robust_z")
    scored = lookup_join(with_median, mads, group_keys, "inner").select(
        "run_id", "metric", "experiment_id", "metric_value", "median", "mad", robust_z
    )
    return scored.filter(F.abs("robust_z") > threshold)


def param_metric_correlation(
    spark: SparkSession,
    source: Source,
    *,
    metric: str = defaults.SCORE_METRIC,
    min_runs: int = 10,
) -> DataFrame:
    """Compute the Pearson correlation of each numeric parameter with the score, per experiment."""
    params = scored_runs(open_registry(spark, source), metric).select(
        "experiment_id", "val_score", explode("params").alias("param", "text")
    )
    numeric_params = params.withColumn("number", parse_number("text")).filter(
        "number IS NOT NULL"
    )
    # Rescale so that squares don't overflow or underflow. Dividing by a power of two is exact.
    group_keys = ["experiment_id", "param"]
    value_cols = ["number", "val_score"]
    exponents = {
        f"{col}_power": floor(log2(F.max(F.abs(col)))) - 1 for col in value_cols
    }
    numeric_params = lookup_join(
        numeric_params,
        numeric_params.groupBy(group_keys).agg(*named(**exponents)),
        group_keys,
    )
    scaled_cols = {
        col: try_divide(col, F.pow(2.0, f"{col}_power")) for col in value_cols
    }
    moments = numeric_params.withColumns(scaled_cols).groupBy(*group_keys, *exponents)
    moments = moments.agg(
        *named(
            runs=count("*"),
            varies=expr(
                "min(number) < max(number) AND min(val_score) < max(val_score)"
            ),
            covariance=covar_pop("number", "val_score"),
            number_sd=stddev_pop("number"),
            score_sd=stddev_pop("val_score"),
        )
    )
    correlation = expr("try_divide(covariance, number_sd * score_sd)")
    scale_factor = F.pow(2.0, F.col("val_score_power") - F.col("number_power"))
    slope = expr("try_divide(covariance, number_sd * number_sd)") * scale_factor
    is_noise = F.abs(correlation) <= CORRELATION_EPSILON
    return moments.filter(F.col("varies") & (F.col("runs") >= min_runs)).select(
        "experiment_id",
        "param",
        "runs",
        when(is_noise, 0.0).otherwise(correlation).alias("correlation"),
        when(is_noise, 0.0).otherwise(slope).alias("slope"),
    )
