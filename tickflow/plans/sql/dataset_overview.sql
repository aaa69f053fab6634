-- Rows, label rate, first and last bar of the stored feature table.
SELECT COUNT(*)::BIGINT AS rows,
       COALESCE(AVG(label::DOUBLE), 0.0) AS label_rate,
       MIN(ts) AS first_ts,
       MAX(ts) AS last_ts
FROM (SELECT label, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features)
