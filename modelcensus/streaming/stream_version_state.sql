SELECT name, version, update_id, changed_at, deleted, status, current_stage, run_id
FROM version_updates
QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY changed_at DESC, update_id DESC) = 1
