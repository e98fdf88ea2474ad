WITH winners AS (
    SELECT *
    FROM version_updates
    WHERE changed_at <= TIMESTAMPTZ '2025-08-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY name, version ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT * FROM model_versions ANTI JOIN winners USING (name, version)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, deleted) FROM winners WHERE NOT deleted
