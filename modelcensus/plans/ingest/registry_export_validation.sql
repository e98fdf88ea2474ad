SELECT 'orphan_version' AS check_name,
       count(*) AS checked,
       count(*) FILTER (name NOT IN (SELECT name FROM registered_models)) AS violations
FROM model_versions
UNION ALL
SELECT 'non_integer_version',
       count(*),
       count(*) FILTER (NOT regexp_full_match(version, ' *[+-]?[0-9]{1,18} *'))
FROM model_versions
UNION ALL
SELECT 'missing_run', count(*), count(*) FILTER (run_id NOT IN (SELECT run_id FROM runs))
FROM model_versions
WHERE run_id <> ''
UNION ALL
SELECT 'updated_before_created',
       count(*),
       count(*) FILTER (last_updated_timestamp < creation_timestamp)
FROM model_versions
WHERE last_updated_timestamp IS NOT NULL AND creation_timestamp IS NOT NULL
UNION ALL
SELECT 'missing_experiment', count(*), count(*) FILTER (e.experiment_id IS NULL)
FROM runs r
LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
WHERE fetch_error IS NULL
UNION ALL
SELECT 'ended_before_started', count(*), count(*) FILTER (end_time < start_time)
FROM runs
WHERE fetch_error IS NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
UNION ALL
SELECT 'orphan_artifact', count(*), count(*) FILTER (run_id NOT IN (SELECT run_id FROM runs))
FROM (SELECT DISTINCT run_id, path FROM run_artifacts)
