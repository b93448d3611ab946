-- All, successful and failed requests per model.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log)
SELECT model_name, count(*) AS requests, count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'error') AS failures
FROM l GROUP BY 1
