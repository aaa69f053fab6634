-- Both models' metrics side by side and the logistic gain in points.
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
), th AS (SELECT * FROM (VALUES ('baseline', 0.6129), ('logistic', 0.4507)) AS t(model, threshold)),
conf AS (
  SELECT th.model, th.threshold, COUNT(s.score) AS rows,
         COUNT(*) FILTER (WHERE s.score >= th.threshold AND s.label = 1) AS tp,
         COUNT(*) FILTER (WHERE s.score >= th.threshold AND s.label = 0) AS fp,
         COUNT(*) FILTER (WHERE s.score < th.threshold AND s.label = 1) AS fn,
         COUNT(*) FILTER (WHERE s.score >= th.threshold) AS pp
  FROM th LEFT JOIN scores s ON s.model = th.model
  GROUP BY th.model, th.threshold
), ev AS (
  SELECT conf.model, conf.threshold::DOUBLE AS threshold, conf.rows::BIGINT AS rows, ap.ap AS pr_auc,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
         CASE WHEN conf.rows = 0 THEN NULL ELSE pp::DOUBLE / conf.rows END AS positive_rate
  FROM conf LEFT JOIN ap ON ap.model = conf.model
), long AS (
  SELECT 'pr_auc' AS metric, model, pr_auc AS v FROM ev
  UNION ALL SELECT 'f1', model, f1 FROM ev
  UNION ALL SELECT 'positive_rate', model, positive_rate FROM ev
)
SELECT metric, MAX(v) FILTER (WHERE model = 'baseline') AS baseline, MAX(v) FILTER (WHERE model = 'logistic') AS logistic,
       (MAX(v) FILTER (WHERE model = 'logistic') - MAX(v) FILTER (WHERE model = 'baseline')) * 100.0 AS diff_pp
FROM long GROUP BY metric
