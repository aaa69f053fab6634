-- Average precision (sum of recall gained times precision) per model.
WITH scores AS (
  SELECT 'baseline' AS model, baseline_score::DOUBLE AS score, label::INT AS label FROM spike_predictions WHERE baseline_score IS NOT NULL AND NOT isnan(baseline_score)
  UNION ALL
  SELECT 'logistic', logistic_probability, label::INT FROM spike_predictions WHERE logistic_probability IS NOT NULL AND NOT isnan(logistic_probability)
), per AS (
  SELECT model, round(score, 12) AS threshold, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM scores GROUP BY model, round(score, 12)
), curve AS (
  SELECT model, threshold, pos,
         SUM(pos) OVER (PARTITION BY model ORDER BY threshold DESC) AS tp,
         SUM(neg) OVER (PARTITION BY model ORDER BY threshold DESC) AS fp,
         SUM(pos) OVER (PARTITION BY model) AS positives
  FROM per
), pr AS (
  SELECT model, threshold, pos, positives, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
         CASE WHEN positives = 0 THEN 1.0 ELSE tp / positives END AS recall
  FROM curve
), ap AS (
  SELECT model, CASE WHEN MAX(positives) = 0 THEN 0.0 ELSE SUM(pos * precision) / MAX(positives) END AS ap FROM pr GROUP BY model
), m AS (SELECT * FROM (VALUES ('baseline'), ('logistic')) AS t(model))
SELECT m.model, ap.ap FROM m LEFT JOIN ap ON ap.model = m.model
