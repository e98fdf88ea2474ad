WITH dated AS (
    SELECT v.name,
           date_trunc('month', epoch_ms(v.creation_timestamp))::DATE AS month,
           v.creation_timestamp = min(v.creation_timestamp) OVER (PARTITION BY v.name) AS is_debut,
           v.creation_timestamp - r.end_time AS wait
    FROM model_versions v
    LEFT JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
    WHERE v.creation_timestamp IS NOT NULL
)
SELECT month,
       count(*) AS versions,
       count(DISTINCT name) AS active_models,
       count(DISTINCT name) FILTER (is_debut) AS new_models,
       (sum(count(*)) OVER (ORDER BY month))::BIGINT AS total_versions,
       median(wait::DOUBLE) FILTER (wait >= 0) AS median_wait_ms
FROM dated
GROUP BY month
