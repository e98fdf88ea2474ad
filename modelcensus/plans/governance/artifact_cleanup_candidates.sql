WITH sizes AS (
    SELECT run_id, count(*) AS files, coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
    FROM (SELECT DISTINCT * FROM run_artifacts)
    GROUP BY run_id
),
naming AS (
    SELECT run_id, current_stage FROM model_versions WHERE run_id <> ''
)
SELECT s.run_id,
       if(s.run_id IN (SELECT run_id FROM naming), 'archived_only', 'unregistered') AS reason,
       CASE WHEN r.run_id IS NULL THEN 'missing'
            WHEN r.fetch_error IS NOT NULL OR r.lifecycle_stage IS NULL THEN 'unknown'
            ELSE r.lifecycle_stage END AS run_state,
       files,
       total_bytes
FROM sizes s
LEFT JOIN runs r ON r.run_id = s.run_id
WHERE s.run_id NOT IN (SELECT run_id FROM naming WHERE current_stage IS DISTINCT FROM 'Archived')
