WITH scored AS (
  SELECT DISTINCT ON (run_id, example_id) run_id, split, label, score
  FROM eval_predictions WHERE task = 'binary' AND score IS NOT NULL AND NOT isnan(score)),
tried AS (
  SELECT DISTINCT run_id, score AS threshold,
         count(*) OVER above AS alerts, count(*) FILTER (label = 1) OVER above AS hits,
         count(*) FILTER (label = 1) OVER (PARTITION BY run_id) AS positives
  FROM scored WHERE split = 'val'
  WINDOW above AS (PARTITION BY run_id ORDER BY score DESC RANGE UNBOUNDED PRECEDING)),
chosen AS (
  SELECT run_id, threshold, 2 * hits / (alerts + positives) AS val_f1 FROM tried WHERE positives > 0
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY 2 * hits / (alerts + positives) DESC, threshold DESC) = 1),
tested AS (
  SELECT c.run_id, count(*) FILTER (score >= threshold) AS alerts,
         count(*) FILTER (score >= threshold AND label = 1) AS hits, count(*) FILTER (label = 1) AS positives
  FROM scored s JOIN chosen c USING (run_id) WHERE split = 'test' GROUP BY c.run_id)
SELECT run_id, threshold, val_f1, coalesce(alerts, 0) AS test_alerts,
       CASE WHEN alerts = 0 THEN 0 ELSE hits / alerts END AS test_precision,
       CASE WHEN positives = 0 THEN 0 ELSE hits / positives END AS test_recall,
       CASE WHEN alerts + positives = 0 THEN 0 ELSE 2 * hits / (alerts + positives) END AS test_f1
FROM chosen LEFT JOIN tested USING (run_id)
