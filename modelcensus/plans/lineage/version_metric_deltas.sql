WITH measured AS (
    SELECT v.name, v.version, v.creation_timestamp,
           unnest(map_keys(r.metrics)) AS metric, unnest(map_values(r.metrics)) AS metric_value
    FROM model_versions v
    JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
)
SELECT name, version, metric, metric_value,
       lag(version) OVER earlier AS previous_version,
       lag(metric_value) OVER earlier AS previous_value,
       metric_value - lag(metric_value) OVER earlier AS delta,
       min(metric_value) OVER earlier AS earlier_min,
       max(metric_value) OVER earlier AS earlier_max
FROM measured
WHERE isfinite(metric_value)
WINDOW earlier AS (
    PARTITION BY name, metric ORDER BY creation_timestamp NULLS FIRST, version
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
