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
),
counts AS (
    SELECT name,
           count(*) FILTER (NOT is_now) AS production_before,
           count(*) FILTER (is_now) AS production_now
    FROM (
        SELECT name, current_stage, false AS is_now FROM model_versions
        UNION ALL
        SELECT name, current_stage, true FROM updated
    )
    WHERE current_stage = 'Production'
    GROUP BY name
)
SELECT name,
       if(production_now = 0, 'lost_production', 'several_in_production') AS alert,
       production_before,
       production_now
FROM counts
WHERE production_now = 0 OR (production_now >= 2 AND production_now > production_before)
