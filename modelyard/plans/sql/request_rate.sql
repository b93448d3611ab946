-- Requests per second in each UTC minute, by status.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log)
SELECT date_trunc('minute', inference_timestamp) AS minute, status, count(*) AS requests, count(*) / 60.0 AS rate
FROM l GROUP BY 1, 2
