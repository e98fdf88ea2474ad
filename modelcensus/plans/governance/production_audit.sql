WITH audited AS (
    SELECT v.name, v.version,
           [
               if(v.status IS DISTINCT FROM 'READY', 'not_ready', NULL),
               if(count(*) OVER (PARTITION BY v.name) > 1, 'several_in_production', NULL)
           ] || CASE
               WHEN coalesce(v.run_id, '') = '' THEN ['no_run_id']
               WHEN r.run_id IS NULL THEN ['run_unavailable']
               ELSE [
                   if(r.lifecycle_stage = 'deleted', 'run_deleted', NULL),
                   if(r.status = 'FINISHED', NULL, 'run_not_finished'),
                   if(r.tags['mlflow.source.git.commit'] <> '', NULL, 'no_commit'),
                   if(len(r.dataset_inputs) > 0 OR r.tags['mlflow.datasets'] <> '',
                      NULL, 'no_dataset')
               ]
           END AS findings
    FROM model_versions v
    LEFT JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
    WHERE v.current_stage = 'Production'
)
SELECT *
FROM (SELECT name, version, unnest(findings) AS finding FROM audited)
WHERE finding IS NOT NULL
