SELECT u.update_id, u.name, u.version, u.current_stage,
       coalesce(u.run_id, '') AS version_run_id,
       r.status AS run_status,
       r.tags['mlflow.user'] AS run_user,
       if(r.run_id IS NULL, NULL, coalesce(r.tags['mlflow.source.git.commit'], ''))
           AS run_git_commit,
       e.name AS run_experiment_name,
       e.tags['mlflow.ownerEmail'] AS experiment_owner_email,
       left(
           if(stored.run_id IS NULL, 'RUN_NOT_FOUND: ' || nullif(u.run_id, ''), stored.fetch_error),
           200
       ) AS extraction_error
FROM (SELECT DISTINCT ON (update_id) * FROM version_updates) u
LEFT JOIN runs stored ON stored.run_id = nullif(u.run_id, '')
LEFT JOIN runs r ON r.run_id = stored.run_id AND r.fetch_error IS NULL
LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
WHERE NOT u.deleted
