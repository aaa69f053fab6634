-- 40 equal-width bins of the finite target; the last bin takes the maximum.
WITH v AS (SELECT sigma_future_60s AS v FROM bar_features WHERE isfinite(sigma_future_60s)),
s AS (
  SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
         CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi,
         COUNT(*) AS n
  FROM v
),
s2 AS (SELECT lo, (hi - lo) / 40.0 AS w FROM s WHERE n > 0),
c AS (SELECT LEAST(FLOOR((v - lo) / w), 39)::BIGINT AS bin, COUNT(*) AS c FROM v CROSS JOIN s2 GROUP BY 1)
SELECT r.bin::INT AS bin, s2.lo + r.bin * s2.w AS lower, s2.lo + (r.bin + 1) * s2.w AS upper, COALESCE(c.c, 0)::BIGINT AS count
FROM s2 CROSS JOIN range(40) AS r(bin) LEFT JOIN c ON c.bin = r.bin
