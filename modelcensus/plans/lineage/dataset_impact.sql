WITH reads AS (
    SELECT run_id, start_time, unnest(dataset_inputs) AS entry FROM runs WHERE fetch_error IS NULL
)
SELECT entry.name AS dataset_name,
       count(DISTINCT nullif(entry.digest, '')) AS digests,
       count(DISTINCT r.run_id) AS runs,
       max(start_time) AS last_read_ts,
       count(DISTINCT [v.name, v.version]) FILTER (v.name IS NOT NULL) AS versions,
       count(DISTINCT v.name) AS models,
       count(DISTINCT v.name) FILTER (v.current_stage = 'Production') AS production_models
FROM reads r
LEFT JOIN model_versions v ON v.run_id = r.run_id AND v.run_id <> ''
WHERE entry.name <> ''
GROUP BY entry.name
