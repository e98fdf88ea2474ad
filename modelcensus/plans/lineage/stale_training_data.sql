WITH reads AS (
    SELECT DISTINCT run_id, start_time, entry.name AS dataset_name, entry.digest AS digest
    FROM (SELECT *, unnest(dataset_inputs) AS entry FROM runs)
    WHERE fetch_error IS NULL AND start_time IS NOT NULL AND entry.name <> '' AND entry.digest <> ''
),
states AS (
    SELECT dataset_name, digest,
           first_value(digest) OVER newest_first AS newest_digest,
           row_number() OVER newest_first - 1 AS newer_digests,
           first_value(min(start_time)) OVER newest_first - min(start_time) AS behind_ms
    FROM reads
    GROUP BY dataset_name, digest
    WINDOW newest_first AS (PARTITION BY dataset_name ORDER BY min(start_time) DESC, digest DESC)
)
SELECT v.name, v.version, s.*
FROM model_versions v
JOIN reads r ON r.run_id = v.run_id AND v.run_id <> ''
JOIN states s ON s.dataset_name = r.dataset_name AND s.digest = r.digest
WHERE v.current_stage = 'Production' AND s.newer_digests > 0
