"""Suggest hyperparameters to try next.

A run's *lift* is its score minus the mean score of its experiment. Param values are bucketed into
*levels*: narrow log-scale bins for numbers, and one level per distinct value otherwise. A level's
*effect* is the mean lift of the runs that use it. It is estimated across all experiments, then
adjusted by an experiment's own runs, weighted by their count. This partial pooling lets new
experiments rely on the global estimate and shrinks the effect of levels with few runs.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    max_by,
    printf,
    rint,
    sequence,
    signum,
    size,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from modelcensus import defaults
from modelcensus.functions.values import ColumnOrName, named, zero_if_null, parse_number
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.operators.running import preceding_count, with_running_aggregates
from modelcensus.plans.training.scores import scored_runs
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import materialize

LEVEL_KEY = ["param", "level"]
EXPERIMENT_PARAM_KEY = ["experiment_id", "param"]

# Weight of the prior in each estimate, as a pseudo-count of runs.
PRIOR_RUNS = 10

# Clip lifts at this many standard deviations so that one outlier run can't skew the estimates.
MAX_DEVIATIONS = 2.0

# ANOVA F-statistic that a param must exceed to be considered significant.
MIN_VARIANCE_RATIO = 5.0

# Bin width is this fraction of the stddev of a param's log values, capped at a quarter decade.
BIN_WIDTH_FACTOR = 1 / 6
MAX_BIN_WIDTH = math.log(10) / 4


def _extract_param_levels(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per param, with ``lift``, ``level`` and, for numbers, ``log``."""
    baselines = runs.groupBy("experiment_id").agg(
        *named(mean=avg("val_score"), bound=MAX_DEVIATIONS * stddev_pop("val_score"))
    )
    lift = expr("if(bound > 0, greatest(-bound, least(bound, val_score - mean)), NULL)")
    run_params = lookup_join(runs, baselines, "experiment_id", "inner").select(
        "experiment_id",
        "run_id",
        lift.alias("lift"),
        explode("params").alias("param", "value"),
    )
    run_params = run_params.filter("value IS NOT NULL").withColumn(
        "number", parse_number("value")
    )
    run_params = run_params.withColumn("log", log(F.abs("number")))
    bin_width = least(BIN_WIDTH_FACTOR * stddev_pop("log"), lit(MAX_BIN_WIDTH))
    bin_widths = run_params.groupBy("param").agg(
        greatest(bin_width, lit(1e-9)).alias("width")
    )
    kind = coalesce(signum("number").cast("string"), concat(lit("="), "value"))
    level = struct(
        *named(kind=kind, bin=zero_if_null(floor(col("log") / col("width") + 0.5)))
    )
    return lookup_join(run_params, bin_widths, "param").withColumn("level", level)


def _correct_experiment_bias(run_params: DataFrame) -> DataFrame:
    """Remove per-experiment bias: trying poor levels lowers the mean score and inflates lifts."""
    level_means = run_params.groupBy(LEVEL_KEY).agg(avg("lift").alias("mean"))
    bias = avg(col("lift") - col("mean")).alias("flattery")
    offsets = (
        lookup_join(run_params, level_means, LEVEL_KEY)
        .groupBy(EXPERIMENT_PARAM_KEY)
        .agg(bias)
    )
    return lookup_join(run_params, offsets, EXPERIMENT_PARAM_KEY).withColumn(
        "lift", col("lift") - col("flattery")
    )


def _estimate_main_effects(run_params: DataFrame) -> DataFrame:
    """Return the main effect (``general``) and modal ``value`` per level of significant params.

    A one-way ANOVA filters out params such as seeds, whose best values are due to noise.
    ``explained_share`` is the fraction of lift variance that a param explains beyond chance.
    """
    aggregates = named(
        runs=count("*"), lift=F.sum("lift"), square=F.sum(col("lift") ** 2)
    )
    value_stats = run_params.groupBy(*LEVEL_KEY, "value", "number", "log").agg(
        *aggregates
    )
    level_stats = value_stats.groupBy(*LEVEL_KEY).agg(
        *(F.sum(name).alias(name) for name in ("runs", "lift", "square")),
        max_by("value", struct("runs", "lift", "value")).alias("value"),
        expr("sum(log * runs) / sum(runs)").alias("log"),
        bool_and(col("number") == rint("number")).alias("is_whole"),
    )
    level_stats = materialize(level_stats)
    anova = level_stats.groupBy("param").agg(
        expr("sum(lift * lift / runs) - pow(sum(lift), 2) / sum(runs)").alias(
            "explained"
        ),
        expr("sum(square) - pow(sum(lift), 2) / sum(runs)").alias("total"),
        expr("try_divide(sum(square - lift * lift / runs), sum(runs - 1))").alias(
            "noise"
        ),
        expr("count(*) - 1").alias("freedom"),
    )
    explained_by_chance = col("noise") * col("freedom")
    is_significant = (col("freedom") > 0) & (
        col("explained") > MIN_VARIANCE_RATIO * explained_by_chance
    )
    explained_share = try_divide(col("explained") - explained_by_chance, "total").alias(
        "explained_share"
    )
    significant_levels = lookup_join(
        level_stats,
        anova.filter(is_significant).select("param", explained_share),
        "param",
        "inner",
    )
    main_effect = col("lift") / (col("runs") + PRIOR_RUNS)
    return _interpolate_peaks(significant_levels.withColumn("general", main_effect))


def _interpolate_peaks(levels: DataFrame) -> DataFrame:
    """Refine ``value`` by parabolic interpolation for bins that outperform both neighbours.

    The resulting value may be untried. ``peak`` is its logarithm and ``bend`` is the curvature.
    """
    levels = levels.withColumn("mean", col("lift") / col("runs"))
    with_neighbours = levels
    for side, offset in (("below", 1), ("above", -1)):
        shifted_level = (
            col("level").withField("bin", col("level.bin") + offset).alias("level")
        )
        neighbours = levels.select(
            "param", shifted_level, struct("log", "mean").alias(side)
        )
        with_neighbours = with_neighbours.join(neighbours, LEVEL_KEY, "left")
    left_slope, right_slope = (
        expr(f"try_divide(mean - {s}.mean, log - {s}.log)") for s in ("below", "above")
    )
    curvature = when(
        (left_slope > 0) & (right_slope < 0),
        (left_slope - right_slope) / expr("above.log - below.log"),
    )
    log_peak = expr("(below.log + log) / 2") + left_slope / (2 * curvature)
    peak_value = exp(log_peak) * col("level.kind").try_cast("double")
    formatted_peak = printf(when(col("is_whole"), "%.0f").otherwise("%.4g"), peak_value)
    value = when(curvature.isNotNull(), formatted_peak).otherwise(col("value"))
    peak_columns = named(value=value, peak=log_peak, bend=curvature)
    return with_neighbours.select(
        *LEVEL_KEY, "general", "mean", "explained_share", *peak_columns
    )


def _find_param_improvements(
    best_run_params: DataFrame, lifts: DataFrame, main_effects: DataFrame
) -> DataFrame:
    """Find the ``value`` with the largest positive ``gain``, if any, for each best run's params.

    If an experiment has tried n levels, its best untried level is among the global top n + 1.
    """
    ranking = main_effects.select(*LEVEL_KEY, (-col("general")).alias("loss"))
    ranking = with_running_aggregates(
        ranking, ["param"], ["loss", "level"], rank=preceding_count()
    )
    level_counts = best_run_params.select(EXPERIMENT_PARAM_KEY).join(
        lifts.groupBy(EXPERIMENT_PARAM_KEY).count(), EXPERIMENT_PARAM_KEY, "left"
    )
    ranks = explode(sequence(lit(0).cast("long"), zero_if_null("count"))).alias("rank")
    top_levels = lookup_join(
        level_counts.select(*EXPERIMENT_PARAM_KEY, ranks),
        ranking,
        ["param", "rank"],
        "inner",
    )
    current_levels = best_run_params.select(
        *EXPERIMENT_PARAM_KEY, "level", struct("value", "log").alias("held")
    )
    candidate_levels = (
        lifts.unionByName(
            top_levels.select(*EXPERIMENT_PARAM_KEY, "level"), allowMissingColumns=True
        )
        .unionByName(current_levels, allowMissingColumns=True)
        .groupBy(*EXPERIMENT_PARAM_KEY, "level")
        .agg(*named(runs=F.sum("runs"), lift=F.sum("lift"), held=F.max("held")))
    )
    residual = zero_if_null("lift") - zero_if_null("runs") * zero_if_null("mean")
    effect = zero_if_null("general") + residual / (zero_if_null("runs") + PRIOR_RUNS)
    peak_distance_penalty = zero_if_null(
        col("bend") * (col("held.log") - col("peak")) ** 2
    )
    baseline = struct((effect - peak_distance_penalty).alias("effect"), "held.value")
    candidate = struct(effect.alias("effect"), "value", "explained_share")
    best_candidates = lookup_join(candidate_levels, main_effects, LEVEL_KEY).groupBy(
        EXPERIMENT_PARAM_KEY
    )
    best_candidates = best_candidates.agg(
        F.max(when(isnotnull("held"), baseline)).alias("now"),
        F.max(when(isnotnull("value"), candidate)).alias("best"),
    )
    gain = (col("best.effect") - col("now.effect")).alias("gain")
    changes = best_candidates.filter("best.value != now.value")
    return changes.select(
        *EXPERIMENT_PARAM_KEY, "best.value", gain, "best.explained_share"
    ).filter("gain > 0")


def _canonical_json(params: ColumnOrName) -> Column:
    return to_json(map_from_entries(sort_array(map_entries(params)))).alias(
        "params_json"
    )


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: acc + x)


def next_params_suggestion(
    spark: SparkSession,
    source: Source,
    *,
    metric: str = defaults.SCORE_METRIC,
    top_n: int = 3,
) -> DataFrame:
    """Suggest hyperparameters to try next in each experiment, ranked by expected gain.

    Each suggestion applies either one or all of the estimated improvements to the experiment's
    best run. Configurations the experiment has already tried, even in failed runs, are excluded.
    ``explained_share``, from 0 to 1, indicates confidence: it is the fraction of variance between
    runs that the changed params explain.
    """
    registry = open_registry(spark, source)
    runs = scored_runs(registry, metric).filter(size("params") > 0)
    run_params = materialize(_extract_param_levels(runs))
    debiased = materialize(
        _correct_experiment_bias(run_params.filter("lift IS NOT NULL"))
    )
    lifts = debiased.groupBy(*EXPERIMENT_PARAM_KEY, "level").agg(
        *named(runs=count("*"), lift=F.sum("lift"))
    )
    best_runs = top_n_per_group(
        runs, ["experiment_id"], [desc("val_score"), "run_id"], 1
    )
    best_runs = materialize(
        best_runs.select("experiment_id", "run_id", "val_score", "params")
    )
    best_run_params = run_params.join(best_runs, "run_id", "semi")
    improvements = _find_param_improvements(
        best_run_params, lifts, materialize(_estimate_main_effects(debiased))
    )

    # The collected list is bounded: at most one improvement per param of the experiment's best run.
    improvement_list = sort_array(
        collect_list(struct("param", "value", "gain", "explained_share"))
    )
    single_changes = transform("improvements", lambda change: array(change))
    change_sets = (
        improvements.groupBy("experiment_id")
        .agg(improvement_list.alias("improvements"))
        .join(best_runs, "experiment_id")
        .withColumn(
            "changes", explode(array_union(array("improvements"), single_changes))
        )
    )
    overrides = map_from_arrays("changes.param", "changes.value")
    suggested_params = map_zip_with(
        "params", overrides, lambda _, old, new: coalesce(new, old)
    )
    suggestions = change_sets.select(
        "experiment_id",
        _canonical_json(suggested_params),
        *named(
            changed_params="changes.param",
            expected_gain=_array_sum("changes.gain"),
            based_on_run_id="run_id",
            best_score="val_score",
            explained_share=least(_array_sum("changes.explained_share"), lit(1.0)),
        ),
    )
    tried_configs = registry.readable_runs.select(
        "experiment_id", _canonical_json("params")
    ).distinct()
    untried_suggestions = suggestions.join(tried_configs, tried_configs.columns, "anti")
    sort_order = [desc("expected_gain"), "params_json"]
    ranked = top_n_per_group(untried_suggestions, ["experiment_id"], sort_order, top_n)
    return ranked.select("experiment_id", "place", *suggestions.columns[1:])
