WITH neighbours AS (
    SELECT v.name, v.version, r.params AS new_params,
           lag(v.version) OVER by_age AS previous_version,
           lag(r.params) OVER by_age AS old_params
    FROM model_versions v
    JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
    WINDOW by_age AS (PARTITION BY v.name ORDER BY v.creation_timestamp NULLS FIRST, v.version)
),
keyed AS (
    SELECT *, unnest(list_distinct(list_concat(map_keys(old_params), map_keys(new_params))))
        AS param
    FROM neighbours
    WHERE previous_version IS NOT NULL
)
SELECT name, version, param, previous_version,
       CASE WHEN old_params[param] IS NULL THEN 'added'
            WHEN new_params[param] IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_params[param] AS old_value,
       new_params[param] AS new_value
FROM keyed
WHERE old_params[param] IS DISTINCT FROM new_params[param]
