WITH entries AS (
    SELECT name, version, unnest(tags) AS entry, generate_subscripts(tags, 1) AS pos
    FROM model_versions
)
SELECT name, version,
       entry.key AS tag_key,
       last(entry.value ORDER BY pos) AS tag_value,
       row_number() OVER (PARTITION BY name, version ORDER BY min(pos))::INTEGER AS tag_pos,
       count(*)::INTEGER AS occurrences
FROM entries
GROUP BY name, version, entry.key
