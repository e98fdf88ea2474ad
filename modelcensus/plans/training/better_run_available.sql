WITH scored AS (
    SELECT *, metrics['val_score'] AS score FROM runs WHERE fetch_error IS NULL AND isfinite(score)
)
SELECT v.name, v.version, v.run_id,
       own.score AS val_score, rival.run_id AS best_run_id, rival.score AS best_score
FROM model_versions v
JOIN scored own ON own.run_id = v.run_id AND v.run_id <> ''
JOIN scored rival ON rival.experiment_id = own.experiment_id
WHERE v.current_stage = 'Production'
  AND rival.status = 'FINISHED' AND rival.lifecycle_stage = 'active'
  AND rival.end_time <= v.creation_timestamp AND rival.score > own.score
QUALIFY row_number() OVER (
    PARTITION BY v.name, v.version ORDER BY rival.score DESC, rival.end_time, rival.run_id
) = 1
