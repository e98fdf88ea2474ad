"""Run summaries with low memory usage regardless of the number of runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from modelcensus import vocabulary as words
from modelcensus.functions.times import utc_date
from modelcensus.functions.values import normalize_account_name, named, zero_if_null
from modelcensus.plans.terms import dataset_states, duration_ms, tag
from modelcensus.plans.training.scores import finished_runs
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import publish

# 2**14 registers: at most 16 KiB per sketch, with a standard error below 1%.
SKETCH_BITS = 14
SKETCH_COLUMNS = ("users", "experiments", "dataset_states")

DURATION_PERCENTILES = (50, 90, 99)


def monthly_sketches(runs: DataFrame) -> DataFrame:
    """Return the run count and a HyperLogLog sketch of each of ``SKETCH_COLUMNS`` per UTC month."""

    def build_sketch(name: str) -> Column:
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), SKETCH_BITS)

    run_inputs = runs.filter("start_time IS NOT NULL").select(
        date_format(utc_date("start_time"), "yyyy-MM").alias("period"),
        *named(
            users=normalize_account_name(tag(words.USER_TAG)),
            experiments="experiment_id",
        ),
        posexplode_outer(dataset_states()).alias("index", "dataset_states"),
    )
    return run_inputs.groupBy("period").agg(
        count_if(zero_if_null("index") == 0).alias("runs"),
        *(build_sketch(name).alias(name) for name in SKETCH_COLUMNS),
    )


def approx_monthly_reach(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Estimate distinct counts of users, experiments and dataset states, per month and overall.

    Writes the ``monthly_sketches`` table to ``out``. The overall row is computed by merging those
    sketches, and any other range of months can be rolled up from that table in the same way.
    """
    sketches = monthly_sketches(open_registry(spark, source).readable_runs)
    monthly = publish(sketches, resolve_output_folder(spark, out), "monthly_sketches")
    overall = monthly.agg(
        *named(period=lit("all"), runs=zero_if_null(F.sum("runs"))),
        *(hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS),
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in SKETCH_COLUMNS)
    return monthly.unionByName(overall).select("period", "runs", *estimates)


def approx_duration_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles and the maximum of training duration per experiment.

    The rank error of each quantile is at most 1/``accuracy`` of the experiment's run count.
    """
    runs = finished_runs(open_registry(spark, source)).filter(duration_ms() >= 0)
    probabilities = [percent / 100 for percent in DURATION_PERCENTILES]
    quantiles = percentile_approx(duration_ms(), probabilities, accuracy)
    return runs.groupBy("experiment_id").agg(
        count("*").alias("runs"),
        *(
            quantiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(DURATION_PERCENTILES)
        ),
        F.max(duration_ms()).alias("max_ms"),
    )


def approx_frequent_params(
    spark: SparkSession, source: Source, *, min_percent: float = 1.0
) -> DataFrame:
    """Find de facto defaults: parameter values used in at least ``min_percent`` of all runs.

    Despite the name, the counts are exact. Partial aggregation reduces a frequent value to one row
    per task before the shuffle, whereas sketches would all have to be merged by a single task.
    """
    runs = open_registry(spark, source).readable_runs
    params = runs.select(explode("params").alias("param", "param_value")).dropna()
    counts = params.groupBy("param", "param_value").agg(count("*").alias("approx_runs"))
    total_runs = runs.select(count("*")).scalar()
    return counts.filter(col("approx_runs") * 100 >= total_runs * min_percent)
