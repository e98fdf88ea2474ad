"""Predict run failure and duration from run parameters alone.

Both predictors are linear models. They train on runs that started before a cutoff and score the
runs that started at or after it. The feature space is derived from the training runs only.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    map_entries,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.times import epoch_ms
from modelcensus.functions.values import bind, named, parse_number
from modelcensus.functions.vectors import sparse_vector
from modelcensus.plans.terms import duration_ms, is_finished
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import materialize

# Feature hashing uses enough buckets per term to make collisions rare, capped so the model fits
# in memory. Beyond the cap, collisions increase but no term is dropped.
FEATURES_PER_TERM = 32
MAX_FEATURES = 2**22

# L2 regularization strength as a pseudo-count of runs. Limits overfitting on rare terms.
PRIOR_RUNS = 1.0

# Fallback predictions for an empty training set.
DEFAULT_PROBABILITY = 0.5
DEFAULT_DURATION_MS = 60_000.0


def param_terms() -> Column:
    """Encode a run's params as an array of structs with a hashed ``term`` and its ``amount``.

    Numeric params matter by order of magnitude, so a positive number is encoded as its logarithm
    plus a presence indicator. All other values are treated as categorical.
    """

    def encode_param(entry: Column) -> Column:
        def hashed_term(
            kind: str, value: Column, *extra_hash_columns: Column
        ) -> Column:
            term_hash = xxhash64(lit(kind), entry["key"], *extra_hash_columns)
            return struct(*named(term=term_hash, amount=value))

        return bind(
            parse_number(entry["value"]),
            lambda number: when(
                number > 0,
                array(hashed_term("has", lit(1.0)), hashed_term("log", log(number))),
            ).otherwise(array(hashed_term("is", lit(1.0), entry["value"]))),
        )

    return coalesce(flatten(transform(map_entries("params"), encode_param)), array())


class TrainingSet:
    """Featurized runs split at a cutoff into training (``earlier``) and scoring (``later``) sets."""

    def __init__(self, runs: DataFrame, label: Column, cutoff: datetime):
        is_before_cutoff = col("start_time") < epoch_ms(cutoff)
        runs = runs.withColumn("terms", param_terms())
        training_runs = runs.filter(is_before_cutoff)
        self.term_count = training_runs.select(explode("terms.term")).distinct().count()
        num_features = min(FEATURES_PER_TERM * self.term_count + 1, MAX_FEATURES)

        def to_sparse_entry(term: Column) -> Column:
            return struct(
                *named(index=pmod(term["term"], num_features), amount=term["amount"])
            )

        features = sparse_vector(num_features, transform("terms", to_sparse_entry))
        self.earlier = materialize(
            training_runs.select(named(features=features, label=label))
        )
        self.later = runs.filter(~is_before_cutoff).withColumn("features", features)
        label_aggregates = named(
            mean=avg("label"), low=F.min("label"), high=F.max("label")
        )
        self.labels = (
            self.earlier.agg(count("*").alias("count"), *label_aggregates)
            .first()
            .asDict()
        )

    @property
    def is_learnable(self) -> bool:
        """Whether the training set has features and at least two distinct labels."""
        return bool(self.term_count) and self.labels["low"] < self.labels["high"]

    @property
    def settings(self) -> dict:
        """Estimator parameters. Standardization is off as it would under-regularize rare terms."""
        reg_param = PRIOR_RUNS / self.labels["count"]
        return {"regParam": reg_param, "standardization": False, "tol": 1e-4}


def run_failure_model(
    spark: SparkSession, source: Source, *, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier on run params and predict failure probability for post-cutoff runs."""
    runs = open_registry(spark, source).readable_runs
    is_failed = col("status") == words.FAILED
    dataset = TrainingSet(
        runs.filter(is_finished() | is_failed), is_failed.cast("double"), cutoff
    )
    scored = dataset.later
    if dataset.is_learnable:
        scored = (
            LogisticRegression(**dataset.settings)
            .fit(dataset.earlier)
            .transform(scored)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit(
            dataset.labels["mean"] if dataset.labels["count"] else DEFAULT_PROBABILITY
        )
    return scored.select(
        "run_id", is_failed.alias("failed"), probability.alias("failure_probability")
    )


def run_duration_model(
    spark: SparkSession, source: Source, *, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train a regression model and predict the duration of post-cutoff runs, for scheduling.

    Predictions are clipped to the range of training durations, even for extreme param values.
    """
    runs = open_registry(spark, source).readable_runs.withColumn(
        "duration_ms", duration_ms()
    )
    finished_runs = runs.filter(is_finished() & (col("duration_ms") > 0))
    dataset = TrainingSet(finished_runs, log("duration_ms"), cutoff)
    label_stats = dataset.labels
    scored = dataset.later
    if dataset.is_learnable:
        model = LinearRegression(**dataset.settings, solver="l-bfgs").fit(
            dataset.earlier
        )
        scored = model.transform(scored)
        min_label = lit(label_stats["low"])
        max_label = lit(label_stats["high"])
        predicted_ms = exp(least(greatest("prediction", min_label), max_label))
    else:
        geometric_mean = exp(lit(label_stats["mean"]))
        predicted_ms = (
            geometric_mean if label_stats["count"] else lit(DEFAULT_DURATION_MS)
        )
    return scored.select("run_id", "duration_ms", predicted_ms.alias("predicted_ms"))
