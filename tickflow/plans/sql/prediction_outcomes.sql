-- Predicted label with a baseline fallback, and whether it matches the label.
WITH p AS (
  SELECT (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_end_ts, product_id, label::INT AS label,
         COALESCE(predicted_label::INT, CASE WHEN baseline_score > 0 THEN 1 ELSE 0 END) AS predicted
  FROM spike_predictions
)
SELECT window_end_ts, product_id, label, predicted, predicted = label AS correct FROM p
