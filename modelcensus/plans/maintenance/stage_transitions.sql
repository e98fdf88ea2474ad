WITH observations AS (
    SELECT name, version, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS valid_from,
           coalesce(current_stage, 'None') AS stage, NULL AS changed_at, NULL AS update_id
    FROM model_versions
    UNION ALL
    SELECT name, version, greatest(changed_at, TIMESTAMPTZ '2025-07-01 00:00:00+00'),
           if(deleted, 'Deleted', coalesce(current_stage, 'None')), changed_at, update_id
    FROM version_updates
),
counted AS (
    SELECT *
    FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY name, version, valid_from ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
),
steps AS (
    SELECT *, lag(stage) OVER (PARTITION BY name, version ORDER BY valid_from) AS from_stage
    FROM counted
)
SELECT from_stage,
       stage AS to_stage,
       count(*) AS moves,
       count(DISTINCT name) AS models,
       max(valid_from) AS latest
FROM steps
WHERE from_stage <> stage
GROUP BY from_stage, stage
