SELECT to_timestamp(floor(epoch_us(changed_at) / 3600000000) * 3600) AS hour_start,
       if(deleted, 'Deleted', coalesce(current_stage, 'None')) AS stage,
       count(*) AS updates,
       count(DISTINCT name) AS models,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_updates
FROM (SELECT DISTINCT ON (update_id) * FROM version_updates)
GROUP BY ALL
