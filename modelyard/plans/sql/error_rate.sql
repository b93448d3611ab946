-- Failed share of requests in each UTC minute.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log)
SELECT date_trunc('minute', inference_timestamp) AS minute, count(*) AS requests,
       count(*) FILTER (WHERE status = 'error') AS errors,
       (count(*) FILTER (WHERE status = 'error') / 60.0) / greatest(count(*) / 60.0, 0.001) AS error_rate
FROM l GROUP BY 1
