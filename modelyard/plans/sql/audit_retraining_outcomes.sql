-- One outcome for each landed or decided batch, and what the promotion rule gives for it.
WITH attempts AS (
  SELECT batch_id, execution_date, status, CASE WHEN candidate_mae <> 0 AND NOT isnan(candidate_mae) THEN candidate_mae END AS candidate_mae,
         CASE WHEN champion_mae <> 0 AND NOT isnan(champion_mae) THEN champion_mae END AS champion_mae
  FROM decision_history
), outcomes AS (
  SELECT a.*, (SELECT count(*) FROM attempts b WHERE b.batch_id = a.batch_id) AS attempts,
         (SELECT arg_max({'mae': b.candidate_mae}, (b.execution_date, b.batch_id)) FROM attempts b
          WHERE b.status = 'PROMOTED' AND (b.execution_date, b.batch_id) < (a.execution_date, a.batch_id)).mae AS expected
  FROM attempts a
  WHERE a.execution_date = (SELECT max(execution_date) FROM attempts b WHERE b.batch_id = a.batch_id)
), ruled AS (
  SELECT *, CASE WHEN candidate_mae IS NULL THEN 'SKIPPED' WHEN expected IS NULL OR candidate_mae < 0.98 * expected THEN 'PROMOTED'
            ELSE 'REJECTED' END AS ruled_status
  FROM outcomes
)
SELECT batch_id, batch_id IN (SELECT batch_id FROM listing_raw) AS landed, coalesce(attempts, 0) AS attempts,
       coalesce(status, 'MISSING') AS status, candidate_mae, champion_mae, expected AS expected_champion_mae, ruled_status,
       status = ruled_status AND (status = 'SKIPPED' OR champion_mae IS NOT DISTINCT FROM expected) AS sound
FROM (SELECT batch_id FROM listing_raw UNION SELECT batch_id FROM decision_history) LEFT JOIN ruled USING (batch_id)
