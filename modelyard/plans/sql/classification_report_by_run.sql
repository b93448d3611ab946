-- Per-class precision, recall, F1 and support with macro and weighted averages.
WITH e AS (SELECT DISTINCT ON (run_id, example_id) run_id, split, label::INT AS t, prediction::INT AS p
           FROM eval_predictions WHERE task IN ('binary', 'multiclass') AND prediction IS NOT NULL),
cls AS (SELECT run_id, split, t AS c FROM e UNION SELECT run_id, split, p FROM e),
m AS (
  SELECT cls.run_id, cls.split, cls.c,
         count(*) FILTER (WHERE e.t = cls.c AND e.p = cls.c) AS correct,
         count(*) FILTER (WHERE e.p = cls.c) AS predicted,
         count(*) FILTER (WHERE e.t = cls.c) AS support
  FROM cls JOIN e ON e.run_id = cls.run_id AND e.split = cls.split GROUP BY 1, 2, 3
), pr AS (
  SELECT run_id, split, c,
         CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall, support
  FROM m
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr
)
SELECT run_id, split, c::VARCHAR AS class, precision, recall, f1, support FROM f
UNION ALL
SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f GROUP BY 1, 2
UNION ALL
SELECT run_id, split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f GROUP BY 1, 2
