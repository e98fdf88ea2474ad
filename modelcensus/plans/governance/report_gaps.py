"""Data quality checks for the report: extraction errors, missing values and silent failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    position,
    regexp_extract,
    rtrim,
    sort_array,
    struct,
    substr,
    when,
)

from modelcensus import vocabulary as words
from modelcensus.functions.collections import has_items, true_condition_names
from modelcensus.functions.strict_json import is_json_array
from modelcensus.functions.values import is_non_empty, is_true, named, null_if_empty
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction import documents
from modelcensus.plans.extraction.history import last_logged_model
from modelcensus.plans.extraction.lineage import get_runs_with_documents
from modelcensus.plans.extraction.listing import INVALID_VERSION, list_models
from modelcensus.plans.extraction.report import build_report
from modelcensus.plans.extraction.runs import with_run
from modelcensus.plans.terms import VERSION_KEY, tag
from modelcensus.sources.registry import Source, open_registry

ERROR_CODE_PATTERN = r"\A([A-Z_]{1,100})(?::|\z)"
EMPTY_VALUES = ("", "{}", "[]")
STANDARD_FOLDER, MANIFEST_NAME = words.MANIFEST_PATH.split("/")


def extraction_error_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Count report errors by scope and error code to show what to fix before the next export."""
    registry = open_registry(spark, source)
    listing = list_models(registry.models, registry.versions)
    has_listing_error = col("list_error").isNotNull()
    model_errors = listing.shortfalls.filter(
        has_listing_error | col("invalid_version").isNotNull()
    )
    model_errors = model_errors.select(
        "name",
        when(has_listing_error, "listing").otherwise("version").alias("scope"),
        coalesce("list_error", lit(INVALID_VERSION)).alias("message"),
    )
    run_errors = with_run(listing.versions, registry, {}).select(
        "name", *named(scope=lit("run"), message="extraction_error")
    )
    error_code = coalesce(
        null_if_empty(regexp_extract("message", ERROR_CODE_PATTERN, 1)), lit("OTHER")
    )
    return (
        model_errors.union(run_errors)
        .filter("message != ''")
        .groupBy("scope", error_code.alias("error_code"))
        .agg(*named(errors=count("*"), models=count_distinct("name")))
    )


def report_column_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Count the populated, empty and null values in each report column."""
    report = build_report(open_registry(spark, source))

    def build_completeness_stats(name: str) -> Column:
        is_empty = col(name).cast("string").isin(*EMPTY_VALUES)
        counts = named(
            filled=count_if(~is_empty),
            empty=count_if(is_empty),
            missing=count_if(is_empty.isNull()),
        )
        return struct(lit(name).alias("column_name"), *counts)

    totals = report.agg(
        array(*map(build_completeness_stats, report.columns)).alias("totals")
    )
    return totals.select(inline("totals"))


def silent_failure_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find failed lookups and malformed documents that leave report values empty with no error."""
    registry = open_registry(spark, source)

    def is_malformed(key: str) -> Column:
        return is_non_empty(tag(key)) & ~is_json_array(tag(key))

    run_fields = {
        "experiment_id": col("experiment_id"),
        "bad_history": is_malformed(words.HISTORY_TAG),
        "bad_datasets": is_malformed(words.DATASETS_TAG),
    }
    runs = get_runs_with_documents(
        registry, run_fields, documents.MANIFEST, documents.FEATURE_SPEC
    )
    runs = runs.select(
        "*", *named(manifest_ok="manifest.readable", spec_ok="spec.readable")
    )
    experiments = registry.experiments.select(
        "experiment_id", lit(True).alias("is_known")
    )
    problems = true_condition_names(
        experiment_missing=expr("extraction_error IS NULL AND is_known IS NULL"),
        history_malformed=col("bad_history"),
        datasets_tag_malformed=col("bad_datasets"),
        manifest_missing=col("manifest_ok").isNull(),
        manifest_unreadable=~col("manifest_ok"),
        feature_spec_unreadable=~col("spec_ok"),
    )
    run_problems = lookup_join(runs, experiments, "experiment_id").withColumn(
        "problems", problems
    )
    versions = lookup_join(registry.versions, run_problems, "run_id", "inner")
    return versions.select(*VERSION_KEY, explode("problems").alias("problem"), "run_id")


def history_manifest_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs whose history and manifest differ in flavors or loader. The report uses history."""
    registry = open_registry(spark, source)
    logged_models = registry.readable_runs.select(
        "run_id", last_logged_model().alias("logged")
    )
    runs_with_manifests = documents.with_documents(
        logged_models, registry.artifacts, documents.MANIFEST
    )
    history_loader = null_if_empty("logged.loader_module")
    manifest_loader = null_if_empty("manifest.loader_module")
    comparison_columns = named(
        flavors_differ=sort_array("logged.flavors") != sort_array("manifest.flavors"),
        loaders_differ=is_true(history_loader != manifest_loader),
        history_loader=history_loader,
        manifest_loader=manifest_loader,
    )
    comparable_runs = runs_with_manifests.filter(
        has_items("logged.flavors") & has_items("manifest.flavors")
    )
    return comparable_runs.select("run_id", *comparison_columns).filter(
        "flavors_differ OR loaders_differ"
    )


def _source_folder() -> Column:
    """Extract the artifact folder from a version's ``source``; null if it is outside its run."""
    source, run_id = col("source"), col("run_id")
    prefix = concat(lit("runs:/"), run_id, lit("/"))
    infix = concat(lit("/"), run_id, lit("/artifacts/"))
    marker = when(source.startswith(prefix), prefix).when(source.contains(infix), infix)
    relative_path = substr(source, position(marker, source) + length(marker))
    return rtrim(relative_path, lit("/"))


def source_path_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Find signatures the report misses because the model was logged outside the default folder."""
    registry = open_registry(spark, source)
    join_keys = ["run_id", "path"]
    custom_path_versions = (
        registry.versions_with_run.withColumn("folder", _source_folder())
        .filter(~col("folder").isin("", STANDARD_FOLDER))
        .withColumn("path", concat("folder", lit(f"/{MANIFEST_NAME}")))
    )
    path = col("path")
    files = registry.artifacts.filter(
        path.endswith(MANIFEST_NAME) & (path != words.MANIFEST_PATH)
    )
    manifest_keys = custom_path_versions.select(join_keys).distinct()
    manifests = documents.decode_files(
        files, join_keys, documents.MANIFEST, manifest_keys
    )
    return lookup_join(custom_path_versions, manifests, join_keys).select(
        *VERSION_KEY,
        "folder",
        col("readable").isNotNull().alias("manifest_found"),
        "signature_inputs",
        "signature_outputs",
    )
