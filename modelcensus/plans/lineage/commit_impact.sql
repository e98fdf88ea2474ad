SELECT coalesce(r.tags['mlflow.source.git.repoURL'], '') AS repo_url,
       r.tags['mlflow.source.git.commit'] AS git_commit,
       count(*) AS versions,
       count(DISTINCT v.name) AS models,
       count(DISTINCT v.run_id) AS runs,
       count(DISTINCT v.name) FILTER (v.current_stage = 'Production') AS production_models,
       list_sort(list_distinct(list(nullif(r.tags['mlflow.source.git.branch'], '')))) AS branches
FROM model_versions v
JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
WHERE git_commit <> ''
GROUP BY ALL
