WITH winners AS (
    SELECT *
    FROM version_updates
    QUALIFY row_number() OVER (
        PARTITION BY name, version ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
updated AS (
    SELECT * FROM model_versions ANTI JOIN winners USING (name, version)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT deleted
)
SELECT name, version, listing_pos, status, description, source, run_id, run_link,
       creation_timestamp, last_updated_timestamp, current_stage, update_id
FROM updated
