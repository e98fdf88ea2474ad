WITH version_entries AS (
    SELECT name, version, unnest(tags) AS entry, generate_subscripts(tags, 1) AS pos
    FROM model_versions
),
entries AS (
    SELECT 'run_tag' AS scope, unnest(map_entries(tags)) AS entry
    FROM runs WHERE fetch_error IS NULL
    UNION ALL
    SELECT 'run_param', unnest(map_entries(params)) FROM runs WHERE fetch_error IS NULL
    UNION ALL
    SELECT 'experiment_tag', unnest(map_entries(tags)) FROM experiments
    UNION ALL
    SELECT 'version_tag', last(entry ORDER BY pos)
    FROM version_entries GROUP BY name, version, entry.key
),
counted AS (
    SELECT scope, entry.key AS entry_key, nullif(entry.value, '') AS filled,
           count(filled) OVER (PARTITION BY scope, entry.key, filled) AS uses
    FROM entries
)
SELECT scope, entry_key,
       count(*) AS holders,
       count(*) - count(filled) AS blanks,
       count(DISTINCT filled) AS distinct_values,
       coalesce(max(length(filled)), 0)::INTEGER AS max_length,
       first(filled ORDER BY uses DESC, filled) AS top_value,
       max(uses) AS top_count
FROM counted
GROUP BY scope, entry_key
