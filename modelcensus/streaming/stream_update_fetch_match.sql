SELECT u.update_id, u.name, u.version, u.run_id,
       count(DISTINCT f.fetch_id) AS matches,
       first(f.fetch_id ORDER BY f.fetched_at, f.fetch_id) AS fetch_id,
       min(f.fetched_at) AS fetched_at
FROM version_updates u
LEFT JOIN run_fetches f
  ON f.run_id = u.run_id AND f.http_status = 200
 AND abs(epoch_us(f.fetched_at) - epoch_us(u.changed_at)) <= 3600000000
WHERE NOT u.deleted AND u.run_id <> ''
GROUP BY u.update_id, u.name, u.version, u.run_id
