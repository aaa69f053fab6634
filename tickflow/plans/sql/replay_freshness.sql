-- Replay progress, backlog and cursor slope per instance.
WITH l AS (SELECT instance, MAX(ts) AS latest_ts, arg_max({r: replay_rows, c: replay_cursor}, ts) AS latest FROM gauge_samples GROUP BY instance),
s AS (
  SELECT g.instance, COUNT(*) AS k, regr_slope(g.replay_cursor::DOUBLE, epoch_us(g.ts) / 1e6) AS slope, var_pop(epoch_us(g.ts) / 1e6) AS vx
  FROM gauge_samples g JOIN l ON l.instance = g.instance
  WHERE g.replay_cursor IS NOT NULL AND g.ts > l.latest_ts - INTERVAL 300 SECOND AND g.ts <= l.latest_ts
  GROUP BY g.instance
)
SELECT l.instance, l.latest_ts, CASE WHEN l.latest.r IS NOT NULL THEN l.latest.c / GREATEST(l.latest.r, 1) END AS progress,
       CASE WHEN l.latest.r IS NOT NULL AND l.latest.c IS NOT NULL THEN GREATEST(l.latest.r - l.latest.c, 0)::BIGINT END AS backlog,
       CASE WHEN s.k >= 2 AND s.vx > 0 THEN s.slope END AS slope
FROM l LEFT JOIN s ON s.instance = l.instance
