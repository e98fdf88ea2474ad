WITH paused AS (
    SELECT *, epoch_us(changed_at) - epoch_us(
        lag(changed_at) OVER (PARTITION BY name ORDER BY changed_at)
    ) AS pause_us
    FROM (SELECT DISTINCT ON (update_id) * FROM version_updates)
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (
        PARTITION BY name ORDER BY changed_at
    ) AS burst
    FROM paused
)
SELECT name,
       min(changed_at) AS burst_start,
       max(changed_at) AS burst_end,
       count(*) AS updates,
       count(DISTINCT version) AS versions,
       count(*) FILTER (deleted) AS deletions
FROM numbered
GROUP BY name, burst
