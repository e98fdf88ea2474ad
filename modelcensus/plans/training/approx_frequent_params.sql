WITH settings AS (
    SELECT unnest(map_keys(params)) AS param, unnest(map_values(params)) AS param_value
    FROM runs
    WHERE fetch_error IS NULL
)
SELECT param, param_value, count(*) AS approx_runs
FROM settings
WHERE param_value IS NOT NULL
GROUP BY param, param_value
HAVING 100 * count(*) >= (SELECT count(*) FROM runs WHERE fetch_error IS NULL)
