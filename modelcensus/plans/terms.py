"""Registry keys, column expressions and aggregations shared by jobs, based on the export schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
    when,
)

from modelcensus import vocabulary as words
from modelcensus.functions.collections import entries_to_map, has_items, normalize_tags
from modelcensus.functions.values import (
    ColumnOrName,
    finite_or_null,
    is_non_empty,
    named,
)
from modelcensus.operators.joins import lookup_join
from modelcensus.sources.registry import Registry

VERSION_KEY = ["name", "version"]

# Sort keys that order a model's versions and a version's updates from oldest to newest.
VERSION_ORDER = ["creation_timestamp", "version"]
UPDATE_ORDER = ["changed_at", "update_id"]


def tag(key: str) -> Column:
    """Return the value of a run or experiment tag, or null if it is missing."""
    return col("tags")[key]


def finite_metric(key: str) -> Column:
    """Return the value of a run metric, or null if it is missing, NaN or infinite."""
    return finite_or_null(col("metrics")[key])


def duration_ms() -> Column:
    """Return a run's duration: null if it hasn't ended, negative if its timestamps are inverted."""
    return col("end_time") - col("start_time")


def is_finished() -> Column:
    """Return whether a run completed."""
    return col("status").eqNullSafe(words.FINISHED)


def has_dataset() -> Column:
    """Return whether a run logged a dataset, either as an input or in the datasets tag."""
    return has_items("dataset_inputs") | is_non_empty(tag(words.DATASETS_TAG))


def dataset_names() -> Column:
    """Return the distinct names of a run's input datasets."""
    return array_distinct(F.filter("dataset_inputs.name", lambda name: name != ""))


def dataset_states() -> Column:
    """Return a run's distinct ``{dataset_name, digest}`` inputs where both fields are non-empty."""
    valid_inputs = F.filter(
        "dataset_inputs", lambda d: (d["name"] != "") & (d["digest"] != "")
    )
    return array_distinct(
        transform(
            valid_inputs,
            lambda d: struct(*named(dataset_name=d["name"], digest=d["digest"])),
        )
    )


def in_stage(stage: str) -> Column:
    """Return whether a version's stage exactly matches ``stage``. Never null."""
    return col("current_stage").eqNullSafe(stage)


def in_production() -> Column:
    """Return whether a version is in production. Never null."""
    return in_stage(words.PRODUCTION)


def stage_name() -> Column:
    """Return a version's stage, defaulting to ``NO_STAGE`` when null."""
    return coalesce("current_stage", lit(words.NO_STAGE))


def stage_after_update() -> Column:
    """Return a version's stage after an update, or ``DELETED`` for a deletion."""
    return when(col("deleted"), words.DELETED).otherwise(stage_name())


def version_tags(versions: DataFrame) -> Column:
    """Normalize the ``tags`` column of ``versions`` to a map, regardless of its stored type."""
    return entries_to_map(normalize_tags("tags", versions.schema["tags"].dataType))


def join_versions_with_runs(
    registry: Registry, how: str, **run_columns: ColumnOrName
) -> DataFrame:
    """Join versions with ``run_columns`` computed from their readable runs.

    Versions without a readable run are kept with ``how="left"`` and dropped with ``"inner"``.
    """
    runs = registry.readable_runs.filter("run_id != ''").select(
        "run_id", *named(**run_columns)
    )
    return lookup_join(registry.versions, runs, "run_id", how)


def count_per_model(
    versions: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Count ``versions`` and ``production_versions`` per group and model, plus ``extra_aggs``."""
    counts = named(
        versions=count("*"), production_versions=count_if(in_production()), **extra_aggs
    )
    return versions.groupBy(*keys, "name").agg(*counts)


def roll_up_model_counts(
    per_model: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Roll up ``count_per_model`` output by ``keys``, adding ``models`` and ``production_models``.

    Pre-aggregating by model avoids distinct counts and spreads a skewed key across many tasks.
    """
    totals = named(
        versions=F.sum("versions"),
        models=count("*"),
        production_versions=F.sum("production_versions"),
        production_models=count_if(col("production_versions") > 0),
        **extra_aggs,
    )
    return per_model.groupBy(*keys).agg(*totals)


def count_dependents(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the versions and models in each group, in total and in production."""
    return roll_up_model_counts(count_per_model(versions, keys), keys)
