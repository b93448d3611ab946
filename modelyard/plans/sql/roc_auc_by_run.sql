-- Exact ROC AUC per binary run and split, tied pairs counting one half.
WITH e AS (SELECT DISTINCT ON (run_id, example_id) * FROM eval_predictions WHERE task = 'binary' AND score IS NOT NULL),
pos AS (SELECT run_id, split, score FROM e WHERE label = 1),
neg AS (SELECT run_id, split, score FROM e WHERE label <> 1),
cnt AS (SELECT run_id, split, count(*) FILTER (WHERE label = 1) AS positives,
               count(*) FILTER (WHERE label <> 1) AS negatives FROM e GROUP BY 1, 2),
pairs AS (SELECT p.run_id, p.split,
                 sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
          FROM pos p JOIN neg n ON p.run_id = n.run_id AND p.split = n.split GROUP BY 1, 2)
SELECT cnt.run_id, cnt.split, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS roc_auc
FROM cnt LEFT JOIN pairs USING (run_id, split)
