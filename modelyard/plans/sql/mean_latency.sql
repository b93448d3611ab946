-- Mean response time of successful requests in each UTC minute.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log WHERE status = 'success')
SELECT date_trunc('minute', inference_timestamp) AS minute, count(*) AS successes,
       (sum(response_time_ms) / 60.0) / greatest(count(*) / 60.0, 0.001) AS mean_latency_ms
FROM l GROUP BY 1
