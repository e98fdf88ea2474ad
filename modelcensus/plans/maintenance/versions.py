"""Upserts and snapshot diffs for model versions.

Each update contains the full version record. Conflicts are resolved as last-write-wins by change
time, regardless of arrival order or duplicate delivery.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    lit,
    map_concat,
    map_from_arrays,
    struct,
    when,
)

from modelcensus import defaults
from modelcensus.functions.collections import diff_maps, prefix_keys
from modelcensus.functions.times import as_utc
from modelcensus.functions.values import empty_if_null
from modelcensus.operators.ranking import latest_per_group
from modelcensus.plans.terms import UPDATE_ORDER, VERSION_KEY, version_tags
from modelcensus.sources.files import join_path
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.schemas import MODEL_VERSIONS
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import KeyedTable


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each version, including deletions."""
    return latest_per_group(updates, VERSION_KEY, UPDATE_ORDER)


def apply_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the versions with their latest updates and deletions applied."""
    latest_updates = get_latest_updates(updates)
    unchanged = versions.join(latest_updates, VERSION_KEY, "anti")
    return unchanged.unionByName(
        latest_updates.filter("NOT deleted").select(versions.columns)
    )


def merge_updates(target: KeyedTable, updates: DataFrame) -> None:
    """Upsert the updates that are newer than the target's row for the same version.

    Deletions are kept as tombstones so that a late-arriving older update can't undo them.
    """
    stored = target.read().select(*VERSION_KEY, struct(*UPDATE_ORDER).alias("stored"))
    candidates = (
        get_latest_updates(updates)
        .drop("received_at")
        .join(stored, VERSION_KEY, "left")
    )
    is_newer = col("stored").isNull() | (struct(*UPDATE_ORDER) > col("stored"))
    target.replace_keys(candidates.filter(is_newer).drop("stored"))


def upsert_versions(registry: Registry, path: str) -> DataFrame:
    """Merge a registry's updates into the keyed table at ``path`` and return the current versions.

    If the table doesn't exist, it is first seeded with the registry's versions.
    """
    target = KeyedTable(registry.spark, path, VERSION_KEY)
    initial_update_cols = {
        "update_id": lit(None).cast("long"),
        "changed_at": lit(None).cast("timestamp"),
        "deleted": lit(False),
    }
    target.seed(registry.versions.withColumns(initial_update_cols))
    merge_updates(target, registry.updates)
    return (
        target.read().filter("NOT deleted").select(*MODEL_VERSIONS.names, "update_id")
    )


def version_upsert(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Merge updates and deletions into a stored table of versions, and return its rows.

    Maintains the keyed table ``model_versions`` in ``out``, seeded from the export on the first
    call. The merge is idempotent, so later calls may replay updates or add new ones in any order.
    """
    path = join_path(resolve_output_folder(spark, out), "model_versions")
    return upsert_versions(open_registry(spark, source), path).drop("tags", "aliases")


def _editable_fields(versions: DataFrame) -> Column:
    """Return a version's user-editable fields as a map from field name to value."""
    fields = {name: col(name) for name in ("status", "current_stage")}
    fields |= {
        name: empty_if_null(name)
        for name in ("description", "source", "run_id", "run_link")
    }
    field_map = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return map_concat(field_map, prefix_keys(version_tags(versions), "tag:"))


def version_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions added, versions removed and fields edited since the export.

    Only net changes are reported, so a reverted edit produces no row.
    """
    registry = open_registry(spark, source)
    versions = registry.versions
    latest_updates = get_latest_updates(registry.updates)
    baseline = versions.select(*VERSION_KEY, _editable_fields(versions).alias("old"))
    new_fields = when(~col("deleted"), _editable_fields(latest_updates))
    joined = latest_updates.select(*VERSION_KEY, new_fields.alias("new")).join(
        baseline, VERSION_KEY, "left"
    )
    has_old = col("old").isNotNull()
    has_new = col("new").isNotNull()
    change_type = (
        when(has_old & has_new, "edited")
        .when(has_new, "added")
        .when(has_old, "removed")
    )
    edits = when(has_old & has_new, diff_maps("old", "new"))
    changes = joined.select(
        *VERSION_KEY, change_type.alias("change"), inline_outer(edits)
    )
    return changes.filter("change != 'edited' OR key IS NOT NULL").select(
        *VERSION_KEY,
        empty_if_null("key").alias("field"),
        "change",
        "old_value",
        "new_value"
    )


def versions_as_of(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.REFRESHED_AT
) -> DataFrame:
    """Return the versions as of a point in time after the export, usable as input to any job."""
    registry = open_registry(spark, source)
    updates_as_of = registry.updates.filter(col("changed_at") <= as_utc(as_of))
    return apply_updates(registry.versions, updates_as_of)
