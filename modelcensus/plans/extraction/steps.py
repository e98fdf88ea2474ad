"""Standalone jobs for the individual extraction steps.

They share their transformations with the report. Use them to compute part of the report at a
fraction of the cost, or to debug which step produced a value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, posexplode

from modelcensus import defaults
from modelcensus import vocabulary as words
from modelcensus.functions.collections import alias_list, array_to_json, map_to_json
from modelcensus.functions.values import named, empty_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction import documents, history, lineage, report, runs
from modelcensus.plans.extraction.listing import (
    EMPTY_STATUS,
    FAILED_STATUS,
    list_models,
)
from modelcensus.plans.terms import VERSION_KEY, version_tags
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.report_csv import read_report_csv, write_report_csv
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import publish

# Reading the export


def scan_registered_models(spark: SparkSession, source: Source) -> DataFrame:
    """Read all registered models."""
    return open_registry(spark, source).models


def scan_model_versions(
    spark: SparkSession, source: Source, *, name: str | None = None
) -> DataFrame:
    """Read all model versions, optionally filtered by model ``name``."""
    versions = open_registry(spark, source).versions
    return versions if name is None else versions.filter(col("name") == name)


def scan_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Read all runs with their tags, params, metrics and dataset inputs."""
    return open_registry(spark, source).runs


def scan_experiments(spark: SparkSession, source: Source) -> DataFrame:
    """Read all experiments."""
    return open_registry(spark, source).experiments


def scan_run_artifacts(spark: SparkSession, source: Source) -> DataFrame:
    """Read only the manifest and feature spec artifacts, deduplicated by run ID and path."""
    files = open_registry(spark, source).artifacts.filter(
        col("path").isin(*words.DOCUMENT_PATHS)
    )
    return files.dropDuplicates(["run_id", "path"])


# Models and versions


def project_model_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Select the name and description of each model."""
    models = open_registry(spark, source).models
    return models.select(
        named(model_name="name", model_description=empty_if_null("description"))
    )


def project_version_details(spark: SparkSession, source: Source) -> DataFrame:
    """Select the number, status, source, timestamps and stage of each version."""
    versions = open_registry(spark, source).versions
    return versions.select(*VERSION_KEY, *named(**report.version_fields()))


def normalize_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each version's tags to a JSON object with deduplicated keys."""
    versions = open_registry(spark, source).versions
    return versions.select(
        *VERSION_KEY, map_to_json(version_tags(versions)).alias("version_tags")
    )


def normalize_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version's aliases as a non-null array."""
    versions = open_registry(spark, source).versions
    aliases = alias_list("aliases", versions.schema["aliases"].dataType)
    return versions.select(*VERSION_KEY, aliases.alias("aliases"))


def filter_versions_with_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions eligible for a run lookup: those with a non-empty run ID."""
    return open_registry(spark, source).versions_with_run.select(*VERSION_KEY, "run_id")


def join_model_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions included in the report, joined to their model description."""
    registry = open_registry(spark, source)
    listed_versions = list_models(registry.models, registry.versions).versions
    return listed_versions.select(
        *VERSION_KEY, *named(model_description=empty_if_null("model_description"))
    )


def anti_join_versionless_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return a placeholder row for each model without versions."""
    return _get_placeholder_rows(spark, source, EMPTY_STATUS)


def flag_model_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return a placeholder row for each model with a failed listing or a non-integer version."""
    return _get_placeholder_rows(spark, source, FAILED_STATUS)


def _get_placeholder_rows(
    spark: SparkSession, source: Source, status: str
) -> DataFrame:
    registry = open_registry(spark, source)
    placeholders = list_models(registry.models, registry.versions).placeholders()
    return placeholders.filter(col("version_status") == status)


# Runs and experiments


def project_run_info(spark: SparkSession, source: Source) -> DataFrame:
    """Select the experiment, name, status, user and timestamps of each readable run."""
    return _select_run_fields(spark, source, **runs.info_fields())


def project_source_provenance(spark: SparkSession, source: Source) -> DataFrame:
    """Select the source path and type, commit, branch and repository of each readable run."""
    return _select_run_fields(spark, source, **runs.provenance_fields())


def project_user_context(spark: SparkSession, source: Source) -> DataFrame:
    """Select the user, notebook, job and cluster of each readable run."""
    return _select_run_fields(spark, source, **runs.user_fields())


def project_datasets_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Select the unparsed datasets tag of each readable run."""
    return _select_run_fields(spark, source, **runs.dataset_fields()).select(
        "run_id", "datasets_tag_json"
    )


def dataset_input_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dataset inputs of each readable run as JSON."""
    return _select_run_fields(spark, source, **runs.dataset_fields()).select(
        "run_id", "dataset_inputs_json"
    )


def _select_run_fields(
    spark: SparkSession, source: Source, **fields: Column
) -> DataFrame:
    return open_registry(spark, source).readable_runs.select("run_id", *named(**fields))


def project_experiment_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Select the name and owner of each experiment."""
    context = runs.experiment_context(open_registry(spark, source).experiments)
    return context.select(
        "run_experiment_id", "run_experiment_name", "experiment_owner_email"
    )


def project_automl_source(spark: SparkSession, source: Source) -> DataFrame:
    """Select each experiment's AutoML training table and target column, if any."""
    context = runs.experiment_context(open_registry(spark, source).experiments)
    return context.select(
        "run_experiment_id", "automl_training_table", "automl_target_col"
    )


def join_run_experiment(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join each readable run to its experiment context."""
    run_experiment_ids = _select_run_fields(
        spark, source, run_experiment_id=col("experiment_id")
    )
    joined = runs.with_experiment(
        run_experiment_ids, open_registry(spark, source).experiments
    )
    return runs.select_report_columns(joined, "run_id")


def join_version_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version with its run attributes, or the error if the run lookup failed."""
    return _get_versions_with_run_fields(spark, source, runs.info_fields())


def flag_run_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version with its run lookup error, if any."""
    return _get_versions_with_run_fields(spark, source, {})


def _get_versions_with_run_fields(
    spark: SparkSession, source: Source, fields: runs.Fields
) -> DataFrame:
    registry = open_registry(spark, source)
    return runs.select_report_columns(
        runs.with_run(registry.versions, registry, fields), *VERSION_KEY
    )


def maps_to_json(
    spark: SparkSession,
    source: Source,
    *,
    include_params: bool = True,
    include_metrics: bool = True,
) -> DataFrame:
    """Serialize each version's tags and its run's params, metrics and tags to JSON."""
    registry = open_registry(spark, source)
    versions_with_tags = registry.versions.withColumn(
        "version_tags", map_to_json(version_tags(registry.versions))
    )
    joined = runs.with_run(
        versions_with_tags,
        registry,
        runs.payload_fields(include_params, include_metrics),
    )
    return runs.select_report_columns(joined.drop("extraction_error"), *VERSION_KEY)


# Model formats


def latest_history_entry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last logged-model history entry of each readable run."""
    return _select_run_fields(spark, source, logged=history.last_logged_model()).select(
        "run_id", "logged.*"
    )


def history_flavors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flavors of each readable run's last logged model."""
    return latest_history_entry(spark, source).select("run_id", "flavors")


def history_loader(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loader module of each readable run's last logged model."""
    return latest_history_entry(spark, source).select("run_id", "loader_module")


def manifest_signature(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the input and output signature from each manifest."""
    manifests = documents.manifests(open_registry(spark, source).artifacts)
    return manifests.select("run_id", "signature_inputs", "signature_outputs")


def resolve_flavors(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each run's model flavors from its history, falling back to its manifest."""
    return lineage.run_model_format(spark, source).select("run_id", "model_flavors")


def resolve_loader(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each run's loader module from its history, falling back to its manifest."""
    return lineage.run_model_format(spark, source).select("run_id", "loader_module")


def join_version_artifacts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each version to its lineage by run ID. Requires the artifacts, not the run record."""
    versions = open_registry(spark, source).versions
    versions_with_lineage = lookup_join(
        versions, lineage.run_lineage(spark, source), "run_id"
    )
    return runs.select_report_columns(versions_with_lineage, *VERSION_KEY)


# Feature store


def filter_feature_store_models(spark: SparkSession, source: Source) -> DataFrame:
    """The versions whose loader looks features up, which alone get feature tables in the report."""
    loaders = resolve_loader(spark, source).filter(lineage.uses_feature_store())
    versions = lookup_join(
        open_registry(spark, source).versions, loaders, "run_id", "inner"
    )
    return versions.select(*VERSION_KEY, "loader_module")


def decode_feature_specs(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each feature spec into a typed row, flagging malformed files as unreadable."""
    return documents.feature_specs(open_registry(spark, source).artifacts)


def declared_feature_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the tables declared in each feature spec, preserving positions and duplicates."""
    tables = decode_feature_specs(spark, source).select("run_id", posexplode("tables"))
    return tables.select("run_id", *named(table_pos=col("pos") + 1, table_name="col"))


def feature_store_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the input columns that each feature spec reads from the feature store."""
    columns = inline(documents.stored_feature_columns())
    return decode_feature_specs(spark, source).select("run_id", columns).drop("source")


def join_features_to_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature of a run with its declared source table."""
    return lineage.run_feature_tables(spark, source).select(
        "run_id", "table_pos", "table_name", explode("features").alias("feature_name")
    )


def collect_table_features(spark: SparkSession, source: Source) -> DataFrame:
    """Collect the features per run and table, preserving order and duplicates."""
    return lineage.run_feature_tables(spark, source).drop("lookup_keys")


def collect_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Collect the distinct lookup keys per run and table."""
    return lineage.run_feature_tables(spark, source).drop("features")


def collect_feature_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each feature spec's tables, features and keys to JSON, regardless of loader."""
    specs = decode_feature_specs(spark, source).withColumn(
        "tables", documents.feature_tables()
    )
    return specs.select("run_id", array_to_json("tables").alias("feature_tables_json"))


# Assembling and writing


def union_report_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the version rows and placeholder rows, without extraction metadata."""
    registry = open_registry(spark, source)
    return report.build_report_rows(registry, report.run_details(registry))


def stamp_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    host: str = defaults.HOST,
    extracted_at: datetime = defaults.EXPORTED_AT,
) -> DataFrame:
    """Build the final report with its host and extraction timestamp, without writing it."""
    return report.with_extraction_metadata(
        union_report_rows(spark, source), host, extracted_at
    )


def summarize_extraction(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the report rows into totals."""
    return report.summarize(union_report_rows(spark, source))


def sink_report_table(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Write the report as Parquet and register it as the temp view ``registry_report``."""
    published_report = publish(
        stamp_snapshot(spark, source),
        resolve_output_folder(spark, out),
        report.REPORT_TABLE,
    )
    published_report.createOrReplaceTempView(report.REPORT_TABLE)
    return published_report


def sink_report_csv(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    extracted_at: datetime = defaults.EXPORTED_AT,
) -> DataFrame:
    """Write the report as CSV only and read it back."""
    report_rows = stamp_snapshot(spark, source, extracted_at=extracted_at)
    return read_report_csv(
        spark,
        write_report_csv(report_rows, resolve_output_folder(spark, out), extracted_at),
    )
