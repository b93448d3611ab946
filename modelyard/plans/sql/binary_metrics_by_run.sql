-- Precision, recall and F1 of class 1 per binary run and split.
WITH e AS (SELECT DISTINCT ON (run_id, example_id) * FROM eval_predictions
           WHERE task = 'binary' AND prediction IS NOT NULL),
c AS (SELECT run_id, split,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn
      FROM e GROUP BY 1, 2),
pr AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT run_id, split, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
