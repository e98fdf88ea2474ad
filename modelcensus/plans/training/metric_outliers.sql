WITH measured AS (
    SELECT run_id, unnest(map_keys(metrics)) AS metric, experiment_id,
           unnest(map_values(metrics)) AS metric_value
    FROM runs
    WHERE fetch_error IS NULL AND experiment_id IS NOT NULL AND status = 'FINISHED'
),
centered AS (
    SELECT *, median(metric_value) OVER (PARTITION BY experiment_id, metric) AS median
    FROM measured
    WHERE isfinite(metric_value)
    QUALIFY count(*) OVER (PARTITION BY experiment_id, metric) >= 10
),
spread AS (
    SELECT *, median(abs(metric_value - median)) OVER (PARTITION BY experiment_id, metric) AS mad
    FROM centered
)
SELECT *, (metric_value - median) / (1.4826 * mad) AS robust_z
FROM spread
WHERE mad > 0 AND abs(robust_z) > 3.5
