-- Up-move probability from the last 30 and 120 finite returns.
WITH attached AS (
  SELECT f.ts AS window_end_ts, f.product_id, f.source, f.midprice, f.return_1s, f.spread_bps,
         f.realized_vol_60s, f.ewma_abs_return, f.sigma_future_60s, f.label::INT AS label,
         p.logistic_probability, p.predicted_label::INT AS predicted_label,
         COALESCE(p.predicted_label::INT, f.label::INT) AS predicted_spike
  FROM (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features) f
  LEFT JOIN (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM spike_predictions) p
    ON f.ts = p.ts AND f.product_id = p.product_id
), ser AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY window_end_ts ASC NULLS FIRST, source ASC NULLS FIRST,
           midprice ASC NULLS FIRST, logistic_probability ASC NULLS FIRST) - 1 AS pos,
         COUNT(*) OVER (PARTITION BY product_id) AS n
  FROM attached
), latest AS (SELECT * FROM ser WHERE pos = n - 1), rets AS (
  SELECT product_id, return_1s AS r,
         COUNT(*) OVER (PARTITION BY product_id) - row_number() OVER (PARTITION BY product_id ORDER BY window_end_ts ASC NULLS FIRST,
           source ASC NULLS FIRST, midprice ASC NULLS FIRST, logistic_probability ASC NULLS FIRST) + 1 AS age,
         COUNT(*) OVER (PARTITION BY product_id) AS cnt
  FROM attached WHERE isfinite(return_1s)
), sig AS (
  SELECT product_id, MAX(cnt) AS returns,
         AVG(r) FILTER (WHERE age <= 30) / GREATEST(CASE WHEN COUNT(*) FILTER (WHERE age <= 30) >= 2 THEN stddev_samp(r) FILTER (WHERE age <= 30) ELSE 0.0 END, 1e-8) AS s30,
         AVG(r) FILTER (WHERE age <= 120) / GREATEST(CASE WHEN COUNT(*) FILTER (WHERE age <= 120) >= 2 THEN stddev_samp(r) FILTER (WHERE age <= 120) ELSE 0.0 END, 1e-8) AS s120
  FROM rets GROUP BY product_id
), dirn AS (
  SELECT p.product_id, COALESCE(sig.returns, 0)::BIGINT AS returns,
         CASE WHEN sig.returns IS NULL THEN 0.5
              ELSE GREATEST(0.25, COALESCE(LEAST(0.75, 0.5 + 0.22 * tanh(1.75 * (0.65 * sig.s30 + 0.35 * sig.s120))), 0.75)) END AS up_probability
  FROM (SELECT DISTINCT product_id FROM attached) p LEFT JOIN sig ON sig.product_id = p.product_id
)
SELECT product_id, returns, up_probability, CASE WHEN up_probability >= 0.57 THEN 'UP BIAS' WHEN up_probability <= 0.43 THEN 'DOWN BIAS' ELSE 'MIXED' END AS bias FROM dirn
