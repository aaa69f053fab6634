-- All, finished and failed runs.
SELECT COUNT(*)::BIGINT AS total_runs,
       COUNT(*) FILTER (WHERE status = 'FINISHED')::BIGINT AS finished_runs,
       COUNT(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_runs
FROM model_runs
