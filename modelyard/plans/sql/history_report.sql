-- Decision history newest first with total runs and runs per outcome.
SELECT row_number() OVER (ORDER BY execution_date DESC, batch_id)::INT AS row_number, batch_id, execution_date, status,
       CASE WHEN status = 'SKIPPED' AND candidate_mae = 0 THEN NULL ELSE candidate_mae END AS candidate_mae,
       CASE WHEN status = 'SKIPPED' AND champion_mae = 0 THEN NULL ELSE champion_mae END AS champion_mae,
       count(*) OVER () AS total_runs, count(*) OVER (PARTITION BY status) AS status_runs
FROM decision_history
