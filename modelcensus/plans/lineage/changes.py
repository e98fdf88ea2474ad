"""Diffs between consecutive versions of a model.

Versions are ordered by creation time. Each job skips versions that have no data to compare, so a
gap in the lineage isn't reported as every entry being removed and re-added.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    map_from_entries,
    reverse,
    struct,
    transform,
    when,
)

from modelcensus.functions.collections import entries_to_map, has_items, diff_maps
from modelcensus.functions.values import finite_or_null, named
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.running import (
    earlier_max,
    earlier_min,
    previous_non_null,
    with_running_aggregates,
)
from modelcensus.plans.extraction.documents import (
    feature_specs,
    manifests,
    signature_entries,
)
from modelcensus.plans.lineage.features import used_features
from modelcensus.plans.terms import VERSION_KEY, VERSION_ORDER, join_versions_with_runs
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.scratch import materialize


def _diff_consecutive_versions(
    registry: Registry, run_entries: DataFrame, modified_label: str
) -> DataFrame:
    """Return one row per version and ``key`` that differs from the previous version.

    ``run_entries`` holds the ``entries`` map to compare for each run; versions of other runs are
    skipped. The ``change`` column is ``added``, ``removed`` or the value of ``modified_label``.
    """
    versions = lookup_join(registry.versions_with_run, run_entries, "run_id", "inner")
    versions = with_running_aggregates(
        versions.select("name", *VERSION_ORDER, "entries"),
        ["name"],
        VERSION_ORDER,
        before=previous_non_null(struct("version", "entries")),
    )
    differences = versions.filter("before IS NOT NULL").select(
        *VERSION_KEY,
        col("before.version").alias("previous_version"),
        inline(diff_maps("before.entries", "entries")),
    )
    change_type = (
        when(col("old_value").isNull(), "added")
        .when(col("new_value").isNull(), "removed")
        .otherwise(modified_label)
    )
    return differences.select(
        *VERSION_KEY,
        "key",
        "previous_version",
        change_type.alias("change"),
        "old_value",
        "new_value",
    )


def version_param_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training parameters that changed between consecutive versions of a model."""
    registry = open_registry(spark, source)
    params = registry.readable_runs.select("run_id", col("params").alias("entries"))
    return _diff_consecutive_versions(registry, params, "changed").withColumnRenamed(
        "key", "param"
    )


def _input_types() -> Column:
    """Map a manifest's typed input columns to their types, keeping the first of duplicate names."""
    typed_inputs = F.filter(
        signature_entries("signature_inputs"), lambda c: c["type"].isNotNull()
    )
    entries = transform(
        typed_inputs, lambda c: struct(*named(key=c["name"], value=c["type"]))
    )
    return entries_to_map(reverse(entries))


def signature_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the input columns each version added, removed or retyped, which may break callers."""
    registry = open_registry(spark, source)
    parsed_manifests = manifests(registry.artifacts, registry.registered_run_ids)
    inputs = materialize(
        parsed_manifests.select("run_id", _input_types().alias("entries"))
    )
    changes = _diff_consecutive_versions(
        registry, inputs.filter(has_items("entries")), "retyped"
    )
    return changes.withColumnsRenamed(
        {"key": "column_name", "old_value": "old_type", "new_value": "new_type"}
    )


def feature_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feature store features that each version started or stopped using."""
    registry = open_registry(spark, source)
    specs = feature_specs(registry.artifacts, registry.registered_run_ids).filter(
        "lists_columns"
    )
    feature_map = map_from_entries(
        transform(used_features(), lambda f: struct(f, lit(True)))
    )
    features = materialize(specs.select("run_id", feature_map.alias("entries")))
    changes = _diff_consecutive_versions(registry, features, "changed")
    return changes.select(*VERSION_KEY, "key.*", "previous_version", "change")


def version_metric_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each metric's delta between versions and its prior range, to detect regressions."""
    versions = join_versions_with_runs(
        open_registry(spark, source), "inner", metrics="metrics"
    )
    metric_values = versions.select(
        "name", *VERSION_ORDER, explode("metrics").alias("metric", "metric_value")
    )
    metric_history = with_running_aggregates(
        metric_values.filter(finite_or_null("metric_value").isNotNull()),
        ["name", "metric"],
        VERSION_ORDER,
        previous_version=previous_non_null("version"),
        previous_value=previous_non_null("metric_value"),
        earlier_min=earlier_min("metric_value"),
        earlier_max=earlier_max("metric_value"),
    )
    return metric_history.select(
        *VERSION_KEY,
        "metric",
        "metric_value",
        "previous_version",
        "previous_value",
        (col("metric_value") - col("previous_value")).alias("delta"),
        "earlier_min",
        "earlier_max",
    )
