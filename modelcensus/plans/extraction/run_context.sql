SELECT r.run_id,
       r.tags['mlflow.user'] AS mlflow_user,
       r.tags['mlflow.databricks.notebookPath'] AS mlflow_notebook_path,
       e.tags['mlflow.ownerEmail'] AS experiment_owner_email,
       r.tags['mlflow.databricks.jobID'] AS job_id,
       r.tags['mlflow.databricks.jobRunID'] AS job_run_id,
       r.tags['mlflow.databricks.cluster.id'] AS cluster_id,
       e.tags['_databricks_automl.table_name'] AS automl_training_table,
       e.tags['_databricks_automl.target_col'] AS automl_target_col,
       r.experiment_id AS run_experiment_id,
       e.name AS run_experiment_name,
       r.artifact_uri AS run_artifact_uri,
       r.run_name,
       r.status AS run_status,
       r.user_id AS run_user_id,
       r.start_time AS run_start_time,
       r.end_time AS run_end_time,
       r.lifecycle_stage AS run_lifecycle_stage,
       coalesce(r.tags['mlflow.source.name'], mlflow_notebook_path, '') AS run_source_notebook_path,
       coalesce(r.tags['mlflow.source.type'], '') AS run_source_type,
       coalesce(r.tags['mlflow.source.git.commit'], '') AS run_git_commit,
       coalesce(r.tags['mlflow.source.git.branch'], '') AS run_git_branch,
       coalesce(r.tags['mlflow.source.git.repoURL'], '') AS run_git_repo_url
FROM runs r
LEFT JOIN experiments e USING (experiment_id)
WHERE r.fetch_error IS NULL
