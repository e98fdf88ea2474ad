"""Incremental report refresh and report snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.times import format_file_timestamp_micros
from modelcensus.functions.values import named
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction import report
from modelcensus.plans.maintenance.versions import apply_updates, upsert_versions
from modelcensus.sources.files import join_path
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.schemas import REPORT
from modelcensus.sources.scratch import Folder, materialize, resolve_output_folder
from modelcensus.sources.tables import KeyedTable, StoredTable


def get_updated_registry(registry: Registry) -> Registry:
    """Apply the registry's updates and materialize the versions, which reports read repeatedly."""
    versions = materialize(apply_updates(registry.versions, registry.updates))
    return registry.with_tables(model_versions=versions)


def _get_incremental_run_details(
    registry: Registry, stored_report: DataFrame
) -> DataFrame:
    """Return a registry's ``run_details``, reusing its models' stored report rows where possible.

    A large model is affected by nearly every refresh, but only its new runs need computing.
    Existing runs are identified using only their IDs, to avoid shuffling the wide rows by model.
    """
    rows = stored_report.withColumnRenamed("version_run_id", "run_id").filter(
        "run_id != ''"
    )
    model_rows = lookup_join(
        rows, registry.models.select(named(model_name="name")), "model_name", "semi"
    )
    existing_ids = materialize(model_rows.select("run_id").distinct())
    new_ids = materialize(
        registry.registered_run_ids.join(existing_ids, "run_id", "anti")
    )
    new_details = report.run_details(
        report.prune_unreferenced_runs(registry, new_ids), run_ids=new_ids
    )
    stored_details = rows.select(new_details.columns).dropDuplicates(["run_id"])
    return stored_details.join(existing_ids, "run_id", "semi").unionByName(new_details)


def report_incremental_refresh(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    host: str = defaults.HOST,
    exported_at: datetime = defaults.EXPORTED_AT,
    refreshed_at: datetime = defaults.REFRESHED_AT,
) -> DataFrame:
    """Refresh a stored report by rebuilding only the models whose versions changed.

    Maintains the keyed tables ``current_report`` and ``current_versions`` in ``out``, seeded from
    the export on the first call. Later calls need only the new updates, in any order; an
    interrupted call must be rerun. Each affected model is rebuilt in full, because a single update
    can add or remove its placeholder row.
    """
    registry = open_registry(spark, source)
    folder = resolve_output_folder(spark, out)
    table = KeyedTable(spark, join_path(folder, "current_report"), ["model_name"])
    with report.report_task_sizing(registry):
        exported = report.prune_unreferenced_runs(registry)
        table.seed(report.build_report(exported, host=host, extracted_at=exported_at))
        versions = upsert_versions(registry, join_path(folder, "current_versions"))
        updated = registry.with_tables(model_versions=versions)
        affected = report.filter_models(updated, registry.updates)
        rows = report.build_report_rows(
            affected, _get_incremental_run_details(affected, table.read())
        )
        table.replace_keys(report.with_extraction_metadata(rows, host, refreshed_at))
    return table.read()


def report_history(spark: SparkSession, folder: str) -> StoredTable:
    """Return the report snapshot table in ``folder``."""
    return StoredTable(spark, join_path(folder, "report_history"), REPORT)


def archive_snapshot(
    history: StoredTable, rows: DataFrame, host: str, snapshot_time: datetime
) -> None:
    """Write report rows with extraction metadata, overwriting any snapshot at ``snapshot_time``."""
    history.publish(
        report.with_extraction_metadata(rows, host, snapshot_time),
        format_file_timestamp_micros(snapshot_time),
    )


def snapshot_totals(history: StoredTable) -> DataFrame:
    """Count the models, rows, errors and production versions in each snapshot."""
    production_count = count_if(col("version_current_stage") == words.PRODUCTION)
    totals = named(**report.total_fields(), production_versions=production_count)
    return history.read().groupBy("extracted_at").agg(*totals)


def report_snapshot_archive(
    spark: SparkSession,
    source: Source,
    *,
    host: str,
    exported_at: datetime,
    refreshed_at: datetime,
    out: Folder = None,
) -> DataFrame:
    """Archive the report before and after the updates, and return the totals of every snapshot.

    Maintains the ``report_history`` table in ``out``. Snapshots are keyed by timestamp, so the
    timestamps have no defaults: a rerun overwrites only its own snapshots. Updates don't affect
    runs, so run details are computed once for both snapshots.
    """
    before = open_registry(spark, source)
    after = get_updated_registry(before)
    run_ids = before.registered_run_ids.union(after.registered_run_ids).distinct()
    history = report_history(spark, resolve_output_folder(spark, out))
    with report.report_task_sizing(before):
        pruned = report.prune_unreferenced_runs(before, run_ids)
        details = materialize(report.run_details(pruned, run_ids=run_ids))
        for registry, snapshot_time in ((before, exported_at), (after, refreshed_at)):
            archive_snapshot(
                history,
                report.build_report_rows(registry, details),
                host,
                snapshot_time,
            )
    return snapshot_totals(history)
