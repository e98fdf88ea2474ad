"""Report columns and lookups for training runs and their experiments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substring, when

from modelcensus import vocabulary as words
from modelcensus.functions.collections import array_to_json, map_to_json
from modelcensus.functions.values import named, null_if_empty, empty_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.terms import tag
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.schemas import REPORT, RUN_INFO

Fields = dict[str, Column]

RUN_NOT_FOUND = "RUN_NOT_FOUND"

# Error messages in the report are truncated to this many characters.
MAX_ERROR_LENGTH = 200


def info_fields() -> Fields:
    """Return the run attribute expressions, keyed by report column name."""
    return {
        "run_" + name.removeprefix("run_"): col(name)
        for name in RUN_INFO.names
        if name != "run_id"
    }


def user_fields() -> Fields:
    """Return a run's user, notebook, job and cluster fields. Missing tags yield null."""
    return {
        "mlflow_user": tag(words.USER_TAG),
        "mlflow_notebook_path": tag(words.NOTEBOOK_TAG),
        "job_id": tag(words.JOB_TAG),
        "job_run_id": tag(words.JOB_RUN_TAG),
        "cluster_id": tag(words.CLUSTER_TAG),
    }


def provenance_fields() -> Fields:
    """Return a run's source code provenance fields. Missing tags yield empty strings.

    The source name falls back to the notebook path when it is null, but not when it is empty.
    """
    fields = {
        "run_source_notebook_path": coalesce(
            tag(words.SOURCE_NAME_TAG), tag(words.NOTEBOOK_TAG)
        ),
        "run_source_type": tag(words.SOURCE_TYPE_TAG),
        "run_git_commit": tag(words.COMMIT_TAG),
        "run_git_branch": tag(words.BRANCH_TAG),
        "run_git_repo_url": tag(words.REPO_TAG),
    }
    return {name: empty_if_null(value) for name, value in fields.items()}


def context_fields() -> Fields:
    """Return a run's combined attribute, user and provenance fields."""
    return info_fields() | user_fields() | provenance_fields()


def payload_fields(include_params: bool = True, include_metrics: bool = True) -> Fields:
    """Serialize a run's params, metrics and tags to JSON. Excluded maps are null and never read."""
    null_string = lit(None).cast("string")
    return {
        "run_params_json": map_to_json("params") if include_params else null_string,
        "run_metrics_json": map_to_json("metrics") if include_metrics else null_string,
        "run_tags_json": map_to_json("tags"),
    }


def dataset_fields() -> Fields:
    """Return a run's dataset inputs and datasets tag, each null if missing or empty."""
    return {
        "dataset_inputs_json": array_to_json("dataset_inputs"),
        "datasets_tag_json": null_if_empty(tag(words.DATASETS_TAG)),
    }


def experiment_context(experiments: DataFrame) -> DataFrame:
    """Select the name, owner and AutoML inputs for each ``run_experiment_id``."""
    return experiments.select(
        named(
            run_experiment_id="experiment_id",
            run_experiment_name="name",
            experiment_owner_email=tag(words.OWNER_TAG),
            automl_training_table=tag(words.AUTOML_TABLE_TAG),
            automl_target_col=tag(words.AUTOML_TARGET_TAG),
        )
    )


def with_experiment(df: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join experiment context on ``run_experiment_id``. A missing experiment is not an error."""
    return lookup_join(df, experiment_context(experiments), "run_experiment_id")


def format_error(message: Column) -> Column:
    """A message as the report's ``extraction_error`` shows it."""
    return substring(message, 1, MAX_ERROR_LENGTH)


def lookup_runs(run_ids: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each of some distinct run ids, with the run's columns and ``extraction_error``.

    The error is null unless the run is missing or couldn't be fetched.
    """
    # Semi-join first so that a small set of IDs can be broadcast, avoiding a shuffle of all runs.
    matched_runs = runs.join(run_ids, "run_id", "semi").withColumn(
        "is_stored", lit(True)
    )
    not_found_message = concat(lit(f"{RUN_NOT_FOUND}: "), "run_id")
    message = when(col("is_stored"), col("fetch_error")).otherwise(not_found_message)
    joined = run_ids.join(matched_runs, "run_id", "left")
    return joined.withColumn("extraction_error", format_error(message))


def null_on_error(fields: Fields) -> list[Column]:
    """Return ``fields`` as aliased columns that are null where ``lookup_runs`` set an error."""
    is_found = col("extraction_error").isNull()
    return [when(is_found, value).alias(name) for name, value in fields.items()]


def with_run(versions: DataFrame, registry: Registry, fields: Fields) -> DataFrame:
    """Add the run's ``fields``, or else an ``extraction_error``, to versions of the registry."""
    runs = lookup_runs(registry.registered_run_ids, registry.runs)
    return lookup_join(
        versions,
        runs.select("run_id", "extraction_error", *null_on_error(fields)),
        "run_id",
    )


def select_report_columns(df: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys``, followed by the report columns present in ``df``, in schema order."""
    available_columns = set(df.columns)
    return df.select(
        *keys, *(name for name in REPORT.names if name in available_columns)
    )


def run_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user, provenance, job, cluster and experiment context of each readable run."""
    registry = open_registry(spark, source)
    runs = registry.readable_runs.select("run_id", *named(**context_fields()))
    return select_report_columns(with_experiment(runs, registry.experiments), "run_id")


def run_payload_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize the params, metrics and tags of each readable run to JSON for flat-file export.

    JSON does not support NaN or infinity, so those metric values become strings.
    """
    return open_registry(spark, source).readable_runs.select(
        "run_id", *named(**payload_fields())
    )
