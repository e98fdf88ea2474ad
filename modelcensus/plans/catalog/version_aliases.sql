WITH claims AS (
    SELECT DISTINCT name, version, unnest(aliases) AS claimed FROM model_versions
),
disputes AS (
    SELECT a.name, a.version, list_sort(list(DISTINCT a.claimed)) AS contested
    FROM claims a
    JOIN claims b ON a.name = b.name AND a.claimed = b.claimed AND a.version <> b.version
    GROUP BY ALL
)
SELECT name, version, coalesce(aliases, []) AS aliases, coalesce(contested, []) AS contested
FROM model_versions
LEFT JOIN disputes USING (name, version)
