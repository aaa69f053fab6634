-- Per-second rates over one-minute windows by endpoint and by source.
WITH r AS (SELECT *, (date_trunc('minute', ts) + CASE WHEN date_trunc('minute', ts) = ts THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END) AS t FROM request_log)
SELECT t AS ts, 'requests' AS series, endpoint AS label, COUNT(*) / 60.0 AS rate FROM r GROUP BY t, endpoint
UNION ALL
SELECT t, 'prediction_requests', source, COUNT(*) / 60.0 FROM r WHERE source IS NOT NULL AND status = 200 GROUP BY t, source
UNION ALL
SELECT t, 'prediction_rows', source, COALESCE(SUM(rows_scored), 0) / 60.0 FROM r WHERE source IS NOT NULL AND status = 200 GROUP BY t, source
