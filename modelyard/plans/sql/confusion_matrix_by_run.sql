-- True-by-predicted class counts per run and split over the full class grid.
WITH e AS (SELECT DISTINCT ON (run_id, example_id) run_id, split, label::INT AS t, prediction::INT AS p
           FROM eval_predictions WHERE task IN ('binary', 'multiclass') AND prediction IS NOT NULL),
cls AS (SELECT run_id, split, t AS c FROM e UNION SELECT run_id, split, p FROM e),
cells AS (SELECT run_id, split, t, p, count(*) AS n FROM e GROUP BY 1, 2, 3, 4)
SELECT a.run_id, a.split, a.c AS true_class, b.c AS predicted_class, coalesce(n, 0) AS count
FROM cls a JOIN cls b ON a.run_id = b.run_id AND a.split = b.split
LEFT JOIN cells ON cells.run_id = a.run_id AND cells.split = a.split AND cells.t = a.c AND cells.p = b.c
