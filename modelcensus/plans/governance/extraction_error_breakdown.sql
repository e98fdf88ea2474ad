WITH listed AS (
    SELECT name, run_id,
           NOT regexp_full_match(version, ' *[+-]?[0-9]{1,18} *') AS is_invalid,
           count(*) FILTER (is_invalid) OVER (
               PARTITION BY name ORDER BY listing_pos, version
           ) AS invalid_so_far
    FROM model_versions
    WHERE name IN (SELECT name FROM registered_models WHERE list_error IS NULL)
),
messages AS (
    SELECT name, 'listing' AS scope, list_error AS message FROM registered_models
    UNION ALL
    SELECT name, 'version', 'INVALID_VERSION' FROM listed WHERE is_invalid AND invalid_so_far = 1
    UNION ALL
    SELECT v.name, 'run', if(r.run_id IS NULL, 'RUN_NOT_FOUND', r.fetch_error)
    FROM listed v
    LEFT JOIN runs r ON r.run_id = v.run_id
    WHERE invalid_so_far = 0 AND v.run_id <> ''
)
SELECT scope,
       if(regexp_full_match(head, '[A-Z_]{1,100}'), head, 'OTHER') AS error_code,
       count(*) AS errors,
       count(DISTINCT name) AS models
FROM (SELECT *, split_part(message, ':', 1) AS head FROM messages WHERE message <> '')
GROUP BY ALL
