-- Share of correct predictions per classification run and split.
WITH e AS (SELECT DISTINCT ON (run_id, example_id) * FROM eval_predictions
           WHERE task IN ('binary', 'multiclass') AND prediction IS NOT NULL)
SELECT run_id, split, count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM e GROUP BY 1, 2
