WITH settings AS (
    SELECT experiment_id, metrics['val_score'] AS score,
           unnest(map_keys(params)) AS param, trim(unnest(map_values(params)), ' ') AS spelled
    FROM runs
    WHERE fetch_error IS NULL AND experiment_id IS NOT NULL AND status = 'FINISHED'
),
numbers AS (
    SELECT *, try_cast(spelled AS DOUBLE) AS number
    FROM settings
    WHERE regexp_full_match(spelled, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
SELECT experiment_id, param,
       count(*) AS runs,
       if(abs(corr(score, number)) <= 1e-9, 0, corr(score, number)) AS correlation,
       if(abs(corr(score, number)) <= 1e-9, 0, regr_slope(score, number)) AS slope
FROM numbers
WHERE isfinite(score) AND isfinite(number)
GROUP BY experiment_id, param
HAVING count(*) >= 10 AND count(DISTINCT number) > 1 AND count(DISTINCT score) > 1
