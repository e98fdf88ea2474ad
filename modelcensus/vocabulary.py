"""Tag keys, artifact paths and status values as they appear in a registry export."""

# Run tags: user and execution environment.
USER_TAG = "mlflow.user"
NOTEBOOK_TAG = "mlflow.databricks.notebookPath"
JOB_TAG = "mlflow.databricks.jobID"
JOB_RUN_TAG = "mlflow.databricks.jobRunID"
CLUSTER_TAG = "mlflow.databricks.cluster.id"

# Run tags: source code and Git metadata.
SOURCE_NAME_TAG = "mlflow.source.name"
SOURCE_TYPE_TAG = "mlflow.source.type"
COMMIT_TAG = "mlflow.source.git.commit"
BRANCH_TAG = "mlflow.source.git.branch"
REPO_TAG = "mlflow.source.git.repoURL"

# Run tags: parent run, logged models and input datasets.
PARENT_TAG = "mlflow.parentRunId"
HISTORY_TAG = "mlflow.log-model.history"
DATASETS_TAG = "mlflow.datasets"

# Experiment tags: owner and AutoML inputs.
OWNER_TAG = "mlflow.ownerEmail"
AUTOML_TABLE_TAG = "_databricks_automl.table_name"
AUTOML_TARGET_TAG = "_databricks_automl.target_col"

# Model metadata files, relative to the run's artifact directory.
MANIFEST_PATH = "model/MLmodel"
FEATURE_SPEC_PATH = "model/data/feature_store/feature_spec.yaml"
DOCUMENT_PATHS = (MANIFEST_PATH, FEATURE_SPEC_PATH)

# Identifies loaders and input columns that use the feature store.
FEATURE_STORE = "feature_store"

# Model version stages. DELETED is specific to this library and marks a removed version.
NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
DELETED = "Deleted"

# Run statuses.
FINISHED = "FINISHED"
FAILED = "FAILED"
