"""Schema definitions for the registry export and the report."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
STRING_MAP = MapType(STRING, STRING)


def struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REGISTERED_MODELS = struct_type(name=STRING, description=STRING, list_error=STRING)

MODEL_VERSIONS = struct_type(
    name=STRING,
    version=STRING,
    listing_pos=IntegerType(),
    status=STRING,
    description=STRING,
    source=STRING,
    run_id=STRING,
    run_link=STRING,
    creation_timestamp=LONG,
    last_updated_timestamp=LONG,
    current_stage=STRING,
    tags=ArrayType(struct_type(key=STRING, value=STRING)),
    aliases=ArrayType(STRING),
)

DATASET_INPUT = struct_type(
    name=STRING, digest=STRING, source_type=STRING, source=STRING, schema=STRING
)

RUN_INFO = struct_type(
    run_id=STRING,
    experiment_id=STRING,
    artifact_uri=STRING,
    run_name=STRING,
    status=STRING,
    user_id=STRING,
    start_time=LONG,
    end_time=LONG,
    lifecycle_stage=STRING,
)

RUNS = StructType(
    [
        *RUN_INFO,
        *struct_type(
            tags=STRING_MAP,
            params=STRING_MAP,
            metrics=MapType(STRING, DoubleType()),
            dataset_inputs=ArrayType(DATASET_INPUT),
            fetch_error=STRING,
        ),
    ]
)

EXPERIMENTS = struct_type(experiment_id=STRING, name=STRING, tags=STRING_MAP)

RUN_ARTIFACTS = struct_type(run_id=STRING, path=STRING, content=BinaryType())

VERSION_UPDATES = StructType(
    [
        *struct_type(
            update_id=LONG,
            changed_at=TIMESTAMP,
            received_at=TIMESTAMP,
            deleted=BooleanType(),
        ),
        *MODEL_VERSIONS,
    ]
)

RUN_FETCHES = struct_type(
    fetch_id=LONG,
    run_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    body=STRING,
)

MODEL_PAGES = struct_type(
    page_id=LONG, fetched_at=TIMESTAMP, page_token=STRING, body=STRING
)

# Snapshot tables read by an extraction, and the incremental feeds that follow the snapshot.
SNAPSHOT_TABLES = {
    "registered_models": REGISTERED_MODELS,
    "model_versions": MODEL_VERSIONS,
    "runs": RUNS,
    "experiments": EXPERIMENTS,
    "run_artifacts": RUN_ARTIFACTS,
}
FEED_TABLES = {
    "version_updates": VERSION_UPDATES,
    "run_fetches": RUN_FETCHES,
    "model_pages": MODEL_PAGES,
}
TABLES = SNAPSHOT_TABLES | FEED_TABLES

# Alternative schemas for version tables that store tags as a map.
TABLES_WITH_TAG_MAPS = {
    name: struct_type(
        **{field.name: field.dataType for field in TABLES[name]} | {"tags": STRING_MAP}
    )
    for name in ("model_versions", "version_updates")
}

# Report columns, in the order downstream consumers expect.
REPORT = struct_type(
    model_name=STRING,
    model_description=STRING,
    version_number=LONG,
    version_status=STRING,
    version_description=STRING,
    version_source=STRING,
    version_run_id=STRING,
    version_run_link=STRING,
    version_creation_ts=LONG,
    version_last_updated_ts=LONG,
    version_current_stage=STRING,
    version_tags=STRING,
    mlflow_user=STRING,
    mlflow_notebook_path=STRING,
    experiment_owner_email=STRING,
    job_id=STRING,
    job_run_id=STRING,
    cluster_id=STRING,
    automl_training_table=STRING,
    automl_target_col=STRING,
    model_signature_inputs=STRING,
    model_signature_outputs=STRING,
    model_flavors=STRING,
    feature_tables_json=STRING,
    dataset_inputs_json=STRING,
    datasets_tag_json=STRING,
    loader_module=STRING,
    run_experiment_id=STRING,
    run_experiment_name=STRING,
    run_artifact_uri=STRING,
    run_name=STRING,
    run_status=STRING,
    run_user_id=STRING,
    run_start_time=LONG,
    run_end_time=LONG,
    run_lifecycle_stage=STRING,
    run_source_notebook_path=STRING,
    run_source_type=STRING,
    run_git_commit=STRING,
    run_git_branch=STRING,
    run_git_repo_url=STRING,
    run_params_json=STRING,
    run_metrics_json=STRING,
    run_tags_json=STRING,
    workspace_host=STRING,
    extraction_error=STRING,
    extracted_at=STRING,
)
