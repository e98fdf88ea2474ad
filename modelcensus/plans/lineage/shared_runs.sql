SELECT run_id,
       count(*) AS versions,
       count(DISTINCT name) AS models,
       count(*) FILTER (current_stage = 'Production') AS production_versions,
       first(name ORDER BY creation_timestamp NULLS LAST, name, version) AS first_name,
       first(version ORDER BY creation_timestamp NULLS LAST, name, version) AS first_version
FROM model_versions
WHERE run_id <> ''
GROUP BY run_id
HAVING count(*) >= 2
