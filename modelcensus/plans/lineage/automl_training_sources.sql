SELECT e.tags['_databricks_automl.table_name'] AS training_table,
       coalesce(e.tags['_databricks_automl.target_col'], '') AS target_col,
       count(DISTINCT e.experiment_id) AS experiments,
       count(DISTINCT r.run_id) AS runs,
       count(v.name) AS versions,
       count(DISTINCT v.name) AS models,
       count(*) FILTER (v.current_stage = 'Production') AS production_versions
FROM experiments e
LEFT JOIN runs r ON r.experiment_id = e.experiment_id AND r.fetch_error IS NULL
LEFT JOIN model_versions v ON v.run_id = r.run_id AND v.run_id <> ''
WHERE training_table <> ''
GROUP BY ALL
