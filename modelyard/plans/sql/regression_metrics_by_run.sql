-- MAE, RMSE and R-squared per regression run and split.
WITH e AS (SELECT DISTINCT ON (run_id, example_id) * FROM eval_predictions
           WHERE task = 'regression' AND prediction IS NOT NULL)
SELECT run_id, split, count(*) AS rows, avg(abs(label - prediction)) AS mae,
       sqrt(avg((label - prediction) ^ 2)) AS rmse,
       CASE WHEN sum((label - (SELECT avg(label) FROM e e2 WHERE e2.run_id = e.run_id AND e2.split = e.split)) ^ 2) = 0 THEN NULL
            ELSE 1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM e GROUP BY 1, 2
