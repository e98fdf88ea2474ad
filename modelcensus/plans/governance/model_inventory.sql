SELECT m.name,
       count(v.name) AS versions,
       count(*) FILTER (current_stage = 'Production') AS production_versions,
       count(*) FILTER (current_stage = 'Staging') AS staging_versions,
       count(*) FILTER (current_stage = 'Archived') AS archived_versions,
       min(creation_timestamp) AS first_created_ts,
       greatest(max(creation_timestamp), max(last_updated_timestamp)) AS last_activity_ts,
       coalesce(
           last_activity_ts < epoch_ms(TIMESTAMP '2025-07-01' - INTERVAL 180 DAY), true
       ) AS is_stale
FROM registered_models m
LEFT JOIN model_versions v ON v.name = m.name
GROUP BY m.name
