"""The lineage of a run's model: its signature, formats, loader, feature tables and datasets.

Lineage is best effort. A bad history, manifest or feature spec gives nulls and never an error,
and a run's documents count even if the run itself is missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, posexplode, to_json, when

from modelcensus import vocabulary as words
from modelcensus.functions.collections import array_to_json
from modelcensus.functions.values import is_non_empty, named
from modelcensus.plans.extraction.documents import (
    FEATURE_SPEC,
    MANIFEST,
    DocumentKind,
    feature_specs,
    feature_tables,
    with_documents,
)
from modelcensus.plans.extraction.history import last_logged_model
from modelcensus.plans.extraction.runs import (
    Fields,
    dataset_fields,
    lookup_runs,
    null_on_error,
    select_report_columns,
)
from modelcensus.sources.registry import Registry, Source, open_registry


def resolved_flavors() -> Column:
    """Return the ``logged`` model's flavors, even if empty, falling back to the manifest's if null."""
    return coalesce("logged.flavors", "manifest.flavors")


def format_fields() -> Fields:
    """Build the model format columns from the last ``logged`` model and the ``manifest``.

    The loader falls back to the manifest independently, and also on an empty string, so flavors
    and loader may come from different documents.
    """
    logged_loader = col("logged.loader_module")
    use_manifest_loader = ~is_non_empty(logged_loader) & col("manifest.loader_readable")
    loader = when(use_manifest_loader, col("manifest.loader_module")).otherwise(
        logged_loader
    )
    return {
        "model_signature_inputs": col("manifest.signature_inputs"),
        "model_signature_outputs": col("manifest.signature_outputs"),
        "model_flavors": to_json(resolved_flavors()),
        "loader_module": loader,
    }


def uses_feature_store() -> Column:
    """Check whether a model's ``loader_module`` performs feature store lookups at inference time."""
    return col("loader_module").contains(words.FEATURE_STORE)


def get_runs_with_documents(
    registry: Registry,
    fields: Fields,
    *kinds: DocumentKind,
    run_ids: DataFrame | None = None
) -> DataFrame:
    """The ``extraction_error``, ``fields`` and documents of each run that a version names.

    ``run_ids`` chooses other distinct ids. Every input has one row per run id, so the joins share
    a partitioning and can't be skewed.
    """
    run_ids = registry.registered_run_ids if run_ids is None else run_ids
    runs = lookup_runs(run_ids, registry.runs).select(
        "run_id", "extraction_error", *null_on_error(fields)
    )
    return with_documents(runs, registry.artifacts, *kinds, run_ids=run_ids)


def extract_run_lineage(
    registry: Registry, fields: Fields, run_ids: DataFrame
) -> DataFrame:
    """Convert the documents from ``get_runs_with_documents`` into the report's lineage columns.

    A feature spec isn't parsed if the history names a loader that doesn't use the feature store.
    """
    fields = fields | dataset_fields()
    run_fields = fields | {"logged": last_logged_model()}
    loader = col("logged.loader_module")
    spec = FEATURE_SPEC.only_if(
        ~is_non_empty(loader) | loader.contains(words.FEATURE_STORE)
    )
    runs = get_runs_with_documents(
        registry, run_fields, MANIFEST, spec, run_ids=run_ids
    )
    with_formats = runs.withColumns(format_fields()).select("*", "spec.*")
    lineage = with_formats.withColumn(
        "tables", when(uses_feature_store(), feature_tables())
    )
    return select_report_columns(
        lineage.withColumn("feature_tables_json", array_to_json("tables")), "run_id"
    )


def run_lineage(
    spark: SparkSession, source: Source, *, run_ids: DataFrame | None = None
) -> DataFrame:
    """Signature, flavors, loader, feature tables and datasets of the runs behind model versions.

    ``run_ids`` chooses other runs: any DataFrame with a ``run_id`` column.
    """
    registry = open_registry(spark, source)
    selected_runs = registry.versions if run_ids is None else run_ids
    distinct_run_ids = selected_runs.select("run_id").filter("run_id != ''").distinct()
    return extract_run_lineage(registry, {}, distinct_run_ids).drop("extraction_error")


def run_model_format(spark: SparkSession, source: Source) -> DataFrame:
    """Return signature, flavors and loader for every run with a record or artifact, registered or not."""
    registry = open_registry(spark, source)
    artifact_run_ids = registry.artifacts.select("run_id").distinct()
    logged = when(col("fetch_error").isNull(), last_logged_model()).alias("logged")
    all_runs = registry.runs.select("run_id", logged).join(
        artifact_run_ids, "run_id", "full"
    )
    with_manifests = with_documents(
        all_runs.filter("run_id != ''"), registry.artifacts, MANIFEST
    )
    return with_manifests.select("run_id", *named(**format_fields()))


def run_feature_tables(spark: SparkSession, source: Source) -> DataFrame:
    """The feature tables that each run declares, with the features and keys it takes from each."""
    specs = feature_specs(open_registry(spark, source).artifacts)
    tables = specs.select(
        "run_id", posexplode(feature_tables()).alias("index", "table")
    )
    return tables.select("run_id", (col("index") + 1).alias("table_pos"), "table.*")
