WITH log AS (SELECT DISTINCT ON (request_id) * FROM inference_log),
failed AS (
  SELECT *, lag(inference_timestamp) OVER (ORDER BY inference_timestamp) AS before FROM log WHERE status = 'error'),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR inference_timestamp > before + INTERVAL 5 MINUTE)
            OVER (ORDER BY inference_timestamp) AS incident
  FROM failed),
incidents AS (
  SELECT incident, min(inference_timestamp) AS started_at, max(inference_timestamp) AS ended_at, count(*) AS errors,
         list_sort(list(DISTINCT model_name)) AS models
  FROM numbered GROUP BY incident),
messages AS (
  SELECT incident, error_message, row_number() OVER (PARTITION BY incident ORDER BY count(*) DESC, error_message) AS place
  FROM numbered WHERE error_message IS NOT NULL GROUP BY incident, error_message)
SELECT i.started_at, i.ended_at, i.errors, count(*) AS requests, i.errors / count(*) AS error_rate,
       avg(l.response_time_ms) AS mean_ms, i.models, m.error_message AS main_error
FROM incidents i
JOIN log l ON l.inference_timestamp BETWEEN i.started_at AND i.ended_at
LEFT JOIN messages m ON m.incident = i.incident AND m.place = 1
GROUP BY i.started_at, i.ended_at, i.errors, i.models, m.error_message
