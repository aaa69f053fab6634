-- Quartiles, 1.5 IQR whiskers and outliers of the EWMA absolute return per label.
WITH v AS (SELECT label::INT AS label, ewma_abs_return AS v FROM bar_features WHERE isfinite(ewma_abs_return)),
q AS (
  SELECT label, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY label
)
SELECT q.label, q.n::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       MIN(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN v ON q.label = v.label
GROUP BY q.label, q.n, q.q1, q.median, q.q3
