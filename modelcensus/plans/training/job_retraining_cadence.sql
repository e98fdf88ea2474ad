WITH executions AS (
    SELECT tags['mlflow.databricks.jobID'] AS job_id,
           tags['mlflow.databricks.jobRunID'] AS job_run_id,
           min(start_time) AS started,
           bool_or(status = 'FAILED') AS failed
    FROM runs
    WHERE fetch_error IS NULL AND start_time IS NOT NULL AND job_id <> '' AND job_run_id <> ''
    GROUP BY ALL
),
gaps AS (
    SELECT *, started - lag(started) OVER (PARTITION BY job_id ORDER BY started) AS gap
    FROM executions
)
SELECT job_id,
       count(*) AS executions,
       count(*) FILTER (failed) AS failed_executions,
       max(started) AS last_start_ts,
       median(gap::DOUBLE) AS median_gap_ms,
       max(gap) AS max_gap_ms,
       (epoch_ms(TIMESTAMP '2025-07-01') - last_start_ts > 3 * median_gap_ms) IS TRUE AS overdue
FROM gaps
GROUP BY job_id
