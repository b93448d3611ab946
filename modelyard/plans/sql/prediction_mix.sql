-- Readmission predictions in the hour up to 2026-03-31 23:00 UTC.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log
           WHERE model_name = 'diabetes-readmission-model' AND status = 'success' AND prediction IS NOT NULL
             AND inference_timestamp > TIMESTAMPTZ '2026-03-31 22:00:00+00'
             AND inference_timestamp <= TIMESTAMPTZ '2026-03-31 23:00:00+00')
SELECT prediction, CASE WHEN prediction = 1 THEN 'at risk' ELSE 'not at risk' END AS risk, count(*) AS count
FROM l GROUP BY 1
