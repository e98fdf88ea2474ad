"""Dataset lineage. A digest identifies one state of a dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    inline,
    posexplode,
    struct,
    transform,
)

from modelcensus import vocabulary as words
from modelcensus.functions.strict_json import json_string, parse_strict_json
from modelcensus.functions.values import named, empty_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.running import preceding_count, with_running_aggregates
from modelcensus.plans.terms import (
    VERSION_KEY,
    count_dependents,
    dataset_names,
    dataset_states,
    in_production,
    tag,
    join_versions_with_runs,
)
from modelcensus.sources.registry import Source, open_registry

DATASETS_TAG_SCHEMA = "array<struct<name:variant, hash:variant>>"


def version_dataset_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per version and training dataset, preserving duplicates and nulls."""
    versions = join_versions_with_runs(
        open_registry(spark, source), "inner", inputs="dataset_inputs"
    )
    inputs = versions.select("*", posexplode("inputs").alias("index", "input"))
    dataset_cols = named(
        dataset_name="input.name",
        digest="input.digest",
        source_type="input.source_type",
        dataset_source="input.source",
        dataset_schema="input.schema",
    )
    position = (col("index") + 1).alias("input_pos")
    return inputs.select(
        *VERSION_KEY, position, "current_stage", "run_id", *dataset_cols
    )


def dataset_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the runs that read each dataset and the versions and models that depend on it."""
    registry = open_registry(spark, source)
    runs = registry.readable_runs
    read_stats = (
        runs.select("start_time", explode(dataset_names()).alias("dataset_name"))
        .groupBy("dataset_name")
        .agg(*named(runs=count("*"), last_read_ts=F.max("start_time")))
    )
    states = runs.select(inline(dataset_states())).distinct()
    digest_counts = states.groupBy("dataset_name").agg(count("*").alias("digests"))
    version_datasets = join_versions_with_runs(
        registry, "inner", datasets=dataset_names()
    )
    version_datasets = version_datasets.withColumn("dataset_name", explode("datasets"))
    count_cols = ["versions", "models", "production_models"]
    return (
        read_stats.join(digest_counts, "dataset_name", "left")
        .join(
            count_dependents(version_datasets, ["dataset_name"]), "dataset_name", "left"
        )
        .select("dataset_name", "digests", "runs", "last_read_ts", *count_cols)
        .fillna(0, ["digests", *count_cols])
    )


def _get_superseded_states(reads: DataFrame) -> DataFrame:
    """Return every dataset state except the latest, with its lag behind the latest."""
    states = reads.groupBy("dataset_name", "digest").agg(
        F.min("start_time").alias("first_seen")
    )
    states = with_running_aggregates(
        states, ["dataset_name"], ["first_seen", "digest"], older=preceding_count()
    )
    latest_states = states.groupBy("dataset_name").agg(
        *named(newest=F.max(struct("first_seen", "digest")), digests=count("*"))
    )
    lag_cols = named(
        newest_digest="newest.digest",
        newer_digests=col("digests") - col("older") - 1,
        behind_ms=col("newest.first_seen") - col("first_seen"),
    )
    joined = lookup_join(states, latest_states, "dataset_name", "inner")
    return joined.select("dataset_name", "digest", *lag_cols).filter(
        "newer_digests > 0"
    )


def stale_training_data(spark: SparkSession, source: Source) -> DataFrame:
    """Find production versions trained on a dataset state that has since been superseded.

    A state's timestamp is the start time of the first run that read it, registered or not.
    """
    registry = open_registry(spark, source)
    timestamped = registry.with_tables(
        runs=registry.runs.filter("start_time IS NOT NULL")
    )
    reads = timestamped.readable_runs.select("start_time", inline(dataset_states()))
    superseded = _get_superseded_states(reads)
    prod_versions = join_versions_with_runs(
        timestamped, "inner", states=dataset_states()
    ).filter(in_production())
    prod_inputs = prod_versions.select(*VERSION_KEY, inline("states"))
    stale = lookup_join(prod_inputs, superseded, ["dataset_name", "digest"], "inner")
    return stale.select(*VERSION_KEY, *superseded.columns)


def dataset_tag_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each run's inputs with its datasets tag, flagging where each dataset appears."""

    def to_dataset_struct(name: Column, digest: Column) -> Column:
        return struct(
            *named(dataset_name=empty_if_null(name), digest=empty_if_null(digest))
        )

    inputs = transform(
        "dataset_inputs",
        lambda entry: to_dataset_struct(entry["name"], entry["digest"]),
    )
    tagged = transform(
        parse_strict_json(tag(words.DATASETS_TAG), DATASETS_TAG_SCHEMA),
        lambda entry: to_dataset_struct(
            json_string(entry["name"]), json_string(entry["hash"])
        ),
    )
    run_datasets = open_registry(spark, source).readable_runs.select(
        "run_id",
        *named(inputs=coalesce(inputs, array()), tagged=coalesce(tagged, array()))
    )
    datasets = run_datasets.withColumn(
        "dataset", explode(array_union("inputs", "tagged"))
    )
    presence_flags = named(
        in_inputs=array_contains("inputs", col("dataset")),
        in_tag=array_contains("tagged", col("dataset")),
    )
    return datasets.select("run_id", "dataset.*", *presence_flags).filter(
        "dataset_name != ''"
    )
