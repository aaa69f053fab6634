-- The eight newest runs with experiment name, UTC start/end text and model type.
WITH mt AS (SELECT run_uuid, MIN(value) AS model_type FROM run_params WHERE key = 'model_type' GROUP BY run_uuid)
SELECT r.run_uuid,
       COALESCE(e.name, 'Default') AS experiment_name,
       r.status,
       strftime(to_timestamp(r.start_time // 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS started_at,
       strftime(to_timestamp(r.end_time // 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ended_at,
       COALESCE(mt.model_type, '—') AS model_type
FROM model_runs r
LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
LEFT JOIN mt ON r.run_uuid = mt.run_uuid
ORDER BY r.start_time DESC, r.run_uuid
LIMIT 8
