WITH inputs AS (
    SELECT v.*, unnest(r.dataset_inputs) AS entry, generate_subscripts(r.dataset_inputs, 1) AS pos
    FROM model_versions v
    JOIN runs r ON r.run_id = v.run_id AND v.run_id <> '' AND r.fetch_error IS NULL
)
SELECT name, version, pos::INTEGER AS input_pos, current_stage, run_id,
       entry.name AS dataset_name,
       entry.digest AS digest,
       entry.source_type AS source_type,
       entry.source AS dataset_source,
       entry.schema AS dataset_schema
FROM inputs
