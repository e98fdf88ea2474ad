WITH placed AS (
    SELECT http_status, floor(epoch_us(fetched_at) / 3600000000) - unnest(range(6)) AS start_hour
    FROM (SELECT DISTINCT ON (fetch_id) * FROM run_fetches)
)
SELECT to_timestamp(start_hour * 3600) AS window_start,
       count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       failures / fetches AS failure_rate
FROM placed
GROUP BY start_hour
