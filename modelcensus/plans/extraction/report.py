"""Build the extraction report for the whole registry, selected models or selected versions."""

import logging
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_user,
    lit,
    when,
)

from modelcensus import defaults
from modelcensus.functions.collections import map_to_json
from modelcensus.functions.times import format_iso_timestamp
from modelcensus.functions.values import (
    is_non_empty,
    named,
    empty_if_null,
    version_number,
)
from modelcensus.operators.joins import lookup_join, bloom_prefilter
from modelcensus.plans.extraction.lineage import extract_run_lineage
from modelcensus.plans.extraction.listing import list_models, placeholder_fields
from modelcensus.plans.extraction.runs import (
    Fields,
    context_fields,
    select_report_columns,
    payload_fields,
    with_experiment,
    with_run,
)
from modelcensus.plans.terms import in_production, version_tags
from modelcensus.session import small_tasks
from modelcensus.sources.files import scanned_bytes
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.report_csv import read_report_csv, write_report_csv
from modelcensus.sources.schemas import REPORT, SNAPSHOT_TABLES
from modelcensus.sources.scratch import Folder, materialize, resolve_output_folder
from modelcensus.sources.tables import publish

log = logging.getLogger(__name__)

REPORT_TABLE = "registry_report"
TOTALS_TABLE = "registry_report_totals"


def version_fields() -> Fields:
    """Return the version attribute expressions, keyed by report column name."""
    return {
        "version_number": version_number("version"),
        "version_status": col("status"),
        "version_description": empty_if_null("description"),
        "version_source": empty_if_null("source"),
        "version_run_id": empty_if_null("run_id"),
        "version_run_link": empty_if_null("run_link"),
        "version_creation_ts": col("creation_timestamp"),
        "version_last_updated_ts": col("last_updated_timestamp"),
        "version_current_stage": col("current_stage"),
    }


def run_details(
    registry: Registry,
    include_params: bool = True,
    include_metrics: bool = True,
    run_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the run-level report columns for ``run_ids``, which must be distinct.

    Defaults to all runs referenced by a version. Details are computed once per run, even if
    several versions share it. Experiments are joined to an ID-only projection to avoid
    shuffling the wide rows by experiment.
    """
    run_ids = registry.registered_run_ids if run_ids is None else run_ids
    run_experiments = registry.runs.select(
        "run_id", *named(run_experiment_id="experiment_id")
    )
    run_experiments = with_experiment(
        run_experiments.join(run_ids, "run_id", "semi"), registry.experiments
    )
    fields = {name: col(name) for name in run_experiments.columns if name != "run_id"}
    fields |= context_fields() | payload_fields(include_params, include_metrics)
    runs = registry.runs.join(run_experiments, "run_id", "left")
    return extract_run_lineage(registry.with_tables(runs=runs), fields, run_ids)


def _version_fields_with_tags(versions: DataFrame) -> Fields:
    return version_fields() | {"version_tags": map_to_json(version_tags(versions))}


def _with_details(df: DataFrame, fields: Fields, details: DataFrame) -> DataFrame:
    model_columns = named(
        model_name="name", model_description=empty_if_null("model_description")
    )
    return lookup_join(
        df.select("run_id", *model_columns, *named(**fields)), details, "run_id"
    )


def build_report_rows(registry: Registry, details: DataFrame) -> DataFrame:
    """Join all version and placeholder rows to ``run_details``, without extraction metadata."""
    listing_rows = list_models(registry.models, registry.versions).rows
    placeholder_values = placeholder_fields()
    is_placeholder = col("is_placeholder")
    fields = {
        name: when(is_placeholder, placeholder_values.get(name)).otherwise(value)
        for name, value in _version_fields_with_tags(listing_rows).items()
    }
    fields["listing_error"] = when(
        is_placeholder, placeholder_values["extraction_error"]
    )
    error = coalesce("listing_error", "extraction_error")
    report_rows = _with_details(listing_rows, fields, details)
    return select_report_columns(report_rows.withColumn("extraction_error", error))


def with_extraction_metadata(
    df: DataFrame, host: str, extracted_at: datetime | None = None
) -> DataFrame:
    """Add the registry host and, if provided, the extraction timestamp to every row."""
    metadata = {"workspace_host": host}
    if extracted_at is not None:
        metadata["extracted_at"] = format_iso_timestamp(extracted_at)
    return select_report_columns(
        df.withColumns({name: lit(value) for name, value in metadata.items()})
    )


def build_report(
    registry: Registry,
    *,
    host: str = defaults.HOST,
    extracted_at: datetime | None = defaults.EXPORTED_AT,
    include_params: bool = True,
    include_metrics: bool = True,
) -> DataFrame:
    """Build the report as a lazy DataFrame, including placeholder rows, without writing it."""
    details = run_details(registry, include_params, include_metrics)
    return with_extraction_metadata(
        build_report_rows(registry, details), host, extracted_at
    )


def prune_unreferenced_runs(
    registry: Registry, run_ids: DataFrame | None = None
) -> Registry:
    """Prefilter runs and artifacts with a Bloom filter on ``run_ids`` or the versions' run IDs.

    Some unreferenced rows may remain. The report is unchanged, but the pruned rows are not
    shuffled when there are too many IDs to broadcast.
    """
    referenced_runs = registry.versions_with_run if run_ids is None else run_ids
    return registry.with_tables(
        runs=bloom_prefilter(registry.runs, referenced_runs, "run_id"),
        run_artifacts=bloom_prefilter(registry.artifacts, referenced_runs, "run_id"),
    )


def report_task_sizing(registry: Registry) -> AbstractContextManager[None]:
    """Return a context manager for report writes that keeps task size constant as input grows."""
    file_backed_tables = (
        registry.table(name) for name in SNAPSHOT_TABLES if name not in registry.tables
    )
    return small_tasks(registry.spark, sum(map(scanned_bytes, file_backed_tables)))


def filter_models(registry: Registry, names: DataFrame) -> Registry:
    """Filter the registry to the models in the ``name`` column of ``names``.

    The models and their versions are materialized because a report reads both several times.
    """
    models = materialize(
        registry.models.join(names.select("name").distinct(), "name", "semi")
    )
    versions = materialize(lookup_join(registry.versions, models, "name", "semi"))
    return registry.with_tables(registered_models=models, model_versions=versions)


def total_fields() -> Fields:
    """Return aggregates that count a report's models, rows and non-empty error messages."""
    return {
        "total_models": count_distinct("model_name"),
        "total_rows": count("*"),
        "errors": count_if(is_non_empty("extraction_error")),
    }


def summarize(report: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row with the report's totals, its column count and the current user."""
    return report.agg(
        *named(**total_fields(), column_count=lit(len(REPORT)), run_by=current_user()),
        *extra_columns,
    )


def _record_totals(report: DataFrame, folder: str, csv_path: str | None = None) -> None:
    csv_path_column = lit(csv_path).cast("string").alias("csv_path")
    totals = publish(summarize(report, csv_path_column), folder, TOTALS_TABLE)
    if log.isEnabledFor(logging.INFO):
        log.info("Extracted the registry into %s: %s", folder, totals.first().asDict())


def registry_report(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    host: str = defaults.HOST,
    extracted_at: datetime = defaults.EXPORTED_AT,
    include_params: bool = True,
    include_metrics: bool = True,
) -> DataFrame:
    """Extract the whole registry: one row per version with its run, owner, code and lineage.

    Rows with a failed lookup are kept, with ``extraction_error`` set. The report is written to
    the table ``registry_report`` in ``out``, and its totals to ``registry_report_totals``.
    """
    registry = open_registry(spark, source)
    report = build_report(
        prune_unreferenced_runs(registry),
        host=host,
        extracted_at=extracted_at,
        include_params=include_params,
        include_metrics=include_metrics,
    )
    folder = resolve_output_folder(spark, out)
    with report_task_sizing(registry):
        published_report = publish(report, folder, REPORT_TABLE)
    _record_totals(published_report, folder)
    return published_report


def registry_csv_export(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    host: str = defaults.HOST,
    extracted_at: datetime = defaults.EXPORTED_AT,
    include_params: bool = True,
    include_metrics: bool = True,
) -> DataFrame:
    """Extract the whole registry and export it as CSV, in a folder named for the extraction time.

    Writes the same tables as ``registry_report``, registers the temp view ``registry_report``
    and adds ``csv_path`` to the totals. Returns the report read back from the CSV files.
    """
    folder = resolve_output_folder(spark, out)
    registry = open_registry(spark, source)
    report = build_report(
        prune_unreferenced_runs(registry),
        host=host,
        extracted_at=extracted_at,
        include_params=include_params,
        include_metrics=include_metrics,
    )
    with report_task_sizing(registry):
        report = publish(report, folder, REPORT_TABLE)
    report.createOrReplaceTempView(REPORT_TABLE)
    path = write_report_csv(report, folder, extracted_at)
    _record_totals(report, folder, path)
    return read_report_csv(spark, path)


def model_report(
    spark: SparkSession,
    source: Source,
    *,
    names: DataFrame | Iterable[str] | None = None,
    host: str = defaults.HOST,
    include_params: bool = False,
    include_metrics: bool = False,
) -> DataFrame:
    """Return all report rows for selected models, by default those with a production version.

    ``names`` overrides the selection with model names or a DataFrame with a ``name`` column.
    """
    registry = open_registry(spark, source)
    if names is None:
        names = registry.versions.filter(in_production())
    elif not isinstance(names, DataFrame):
        model_names = [names] if isinstance(names, str) else names
        names = spark.createDataFrame([(name,) for name in model_names], "name string")
    return build_report(
        filter_models(registry, names),
        host=host,
        extracted_at=None,
        include_params=include_params,
        include_metrics=include_metrics,
    )


def version_metadata(
    spark: SparkSession,
    source: Source,
    *,
    versions: DataFrame | None = None,
    host: str = defaults.HOST,
    include_params: bool = True,
    include_metrics: bool = False,
) -> DataFrame:
    """Return a report row per version with a valid number, regardless of model listing errors.

    ``versions`` overrides the input with any DataFrame that has the ``model_versions`` columns.
    """
    registry = open_registry(spark, source)
    if versions is not None:
        registry = registry.with_tables(model_versions=versions)
    valid_versions = registry.versions.filter(version_number("version").isNotNull())
    descriptions = registry.models.select(
        "name", *named(model_description="description")
    )
    details = run_details(registry, include_params, include_metrics)
    enriched_versions = lookup_join(valid_versions, descriptions, "name")
    return with_extraction_metadata(
        _with_details(
            enriched_versions, _version_fields_with_tags(enriched_versions), details
        ),
        host,
    )


def extraction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the extraction totals without reading any artifacts."""
    registry = open_registry(spark, source)
    listing_rows = with_run(
        list_models(registry.models, registry.versions).rows, registry, {}
    )
    listing_error = when(
        col("is_placeholder"), placeholder_fields()["extraction_error"]
    )
    error = coalesce(listing_error, "extraction_error")
    return summarize(
        listing_rows.select(named(model_name="name", extraction_error=error))
    )
