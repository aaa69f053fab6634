-- The 120 newest predictions and the latest prediction time.
WITH p AS (
  SELECT (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts, product_id, label::INT AS label, baseline_score, logistic_probability,
         predicted_label::INT AS predicted_label
  FROM spike_predictions
), r AS (
  SELECT row_number() OVER (ORDER BY ts DESC, product_id ASC NULLS FIRST, label ASC NULLS FIRST,
           baseline_score ASC NULLS FIRST, logistic_probability ASC NULLS FIRST, predicted_label ASC NULLS FIRST)::BIGINT AS rank,
         ts AS window_end_ts, product_id, label, baseline_score, logistic_probability, predicted_label,
         MAX(ts) OVER () AS latest_ts
  FROM p
)
SELECT * FROM r WHERE rank <= 120
