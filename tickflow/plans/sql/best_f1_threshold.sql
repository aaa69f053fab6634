-- Best-F1 threshold per model; lowest threshold wins ties; defaults without scores.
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
), f AS (
  SELECT *, 2 * precision * recall / (precision + recall + 1e-12) AS f1,
         row_number() OVER (PARTITION BY model ORDER BY 2 * precision * recall / (precision + recall + 1e-12) DESC, threshold ASC) AS r
  FROM pr
), m AS (SELECT * FROM (VALUES ('baseline', 0.0), ('logistic', 0.5)) AS t(model, d))
SELECT m.model, COALESCE(f.threshold, m.d) AS threshold, f.precision, f.recall, f.f1
FROM m LEFT JOIN f ON f.model = m.model AND f.r = 1
