-- Replay of unregistered finished house-price runs against a champion with a 2% margin.
WITH RECURSIVE v AS (SELECT DISTINCT * FROM model_versions WHERE model_name = 'house-price-model'),
champ AS (
  SELECT run_id FROM v
  ORDER BY CASE WHEN alias = 'champion' THEN 2 WHEN stage = 'Production' THEN 1 ELSE 0 END DESC, version DESC LIMIT 1
), champ_mae AS (
  SELECT (SELECT metrics['mae'] FROM runs WHERE run_id = (SELECT run_id FROM champ)) AS m
), c AS (
  SELECT run_id, metrics['mae'] AS mae, row_number() OVER (ORDER BY started_at, run_id) AS pos
  FROM runs WHERE experiment = 'house_prices' AND status = 'FINISHED' AND metrics['mae'] IS NOT NULL
    AND NOT isnan(metrics['mae']) AND run_id NOT IN (SELECT run_id FROM model_versions)
), walk(pos, champion) AS (
  SELECT 0::BIGINT, (SELECT m FROM champ_mae)
  UNION ALL
  SELECT c.pos, CASE WHEN walk.champion IS NULL OR c.mae < 0.98 * walk.champion THEN c.mae ELSE walk.champion END
  FROM walk JOIN c ON c.pos = walk.pos + 1
)
SELECT c.run_id, c.mae AS candidate_mae, w.champion AS champion_mae,
       CASE WHEN w.champion IS NULL OR c.mae < 0.98 * w.champion THEN 'PROMOTED' ELSE 'REJECTED' END AS decision
FROM c JOIN walk w ON w.pos = c.pos - 1
