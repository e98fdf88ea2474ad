SELECT experiment_id,
       row_number() OVER (
           PARTITION BY experiment_id
           ORDER BY metrics['val_score'] DESC, start_time NULLS LAST, run_id
       )::INTEGER AS place,
       run_id,
       metrics['val_score'] AS val_score,
       (SELECT count(*) FROM model_versions v WHERE v.run_id = nullif(r.run_id, '')) AS versions
FROM runs r
WHERE fetch_error IS NULL AND experiment_id IS NOT NULL AND status = 'FINISHED'
  AND lifecycle_stage = 'active' AND isfinite(metrics['val_score'])
QUALIFY place <= 3
