WITH latest AS (
    SELECT name, coalesce(current_stage, 'None') AS stage, version, run_id,
           try_cast(trim(version) AS BIGINT) AS version_number
    FROM model_versions
    WHERE regexp_full_match(version, ' *[+-]?[0-9]{1,18} *')
    QUALIFY row_number() OVER (
        PARTITION BY name, stage ORDER BY version_number DESC, version DESC
    ) = 1
)
SELECT v.name, v.stage, v.version, v.version_number,
       r.tags['mlflow.user'] AS trained_by,
       r.tags['mlflow.source.git.commit'] AS git_commit,
       e.name AS experiment_name
FROM latest v
LEFT JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
