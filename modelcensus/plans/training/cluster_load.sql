WITH spans AS (
    SELECT tags['mlflow.databricks.cluster.id'] AS cluster_id, start_time, end_time
    FROM runs
    WHERE fetch_error IS NULL AND cluster_id <> '' AND end_time > start_time
),
measured AS (
    SELECT *,
           max(end_time) OVER (
               PARTITION BY cluster_id ORDER BY start_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS covered_until,
           (SELECT count(*)
            FROM spans o
            WHERE o.cluster_id = s.cluster_id
              AND o.start_time <= s.start_time AND s.start_time < o.end_time) AS running
    FROM spans s
)
SELECT cluster_id,
       count(*) AS runs,
       sum(end_time - start_time)::BIGINT AS run_ms,
       sum(greatest(end_time - greatest(start_time, covered_until), 0))::BIGINT AS busy_ms,
       max(running) AS peak_runs,
       first(start_time ORDER BY running DESC, start_time) AS peak_ts
FROM measured
GROUP BY cluster_id
