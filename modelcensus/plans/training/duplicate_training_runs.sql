WITH recipes AS (
    SELECT run_id, start_time,
           tags['mlflow.source.git.commit'] AS git_commit,
           list_sort(map_entries(params)) AS settings,
           list_sort(list_distinct([[d.name, d.digest] FOR d IN dataset_inputs])) AS inputs,
           greatest(end_time - start_time, 0) AS spent,
           if(isfinite(metrics['val_score']), metrics['val_score'], NULL) AS score
    FROM runs
    WHERE fetch_error IS NULL AND status = 'FINISHED' AND git_commit <> ''
      AND cardinality(params) > 0 AND len(dataset_inputs) > 0
),
grouped AS (
    SELECT *, first_value(run_id) OVER (
        PARTITION BY git_commit, settings, inputs ORDER BY start_time NULLS LAST, run_id
    ) AS first_run_id
    FROM recipes
)
SELECT first_run_id, git_commit,
       count(*) AS runs,
       (sum(spent) FILTER (run_id <> first_run_id))::BIGINT AS wasted_ms,
       max(score) - min(score) AS score_spread
FROM grouped
GROUP BY first_run_id, git_commit
HAVING count(*) >= 2
