WITH owned AS (
    SELECT v.name, v.current_stage = 'Production' AS is_live,
           coalesce(
               nullif(lower(trim(e.tags['mlflow.ownerEmail'], ' ')), ''),
               nullif(lower(trim(r.tags['mlflow.user'], ' ')), ''),
               nullif(lower(trim(r.user_id, ' ')), ''),
               ''
           ) AS owner
    FROM model_versions v
    LEFT JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
    LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
)
SELECT owner,
       count(*) AS versions,
       count(DISTINCT name) AS models,
       count(*) FILTER (is_live) AS production_versions,
       count(DISTINCT name) FILTER (is_live AND owners = 1) AS sole_production_models
FROM (SELECT *, count(DISTINCT owner) OVER (PARTITION BY name) AS owners FROM owned)
GROUP BY owner
