-- Latency quantiles per five-minute window from cumulative buckets with linear interpolation.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log WHERE status = 'success'),
b AS (SELECT * FROM (VALUES (1, 0.005), (2, 0.01), (3, 0.025), (4, 0.05), (5, 0.075), (6, 0.1), (7, 0.25), (8, 0.5),
                            (9, 0.75), (10, 1.0), (11, 2.5), (12, 5.0), (13, 7.5), (14, 10.0)) v(i, le)),
w AS (SELECT to_timestamp(floor(epoch(inference_timestamp) / 300) * 300) AS window_start,
             response_time_ms / 1000.0 AS s FROM l),
n AS (SELECT window_start, count(*) AS requests FROM w GROUP BY 1),
c AS (SELECT n.window_start, n.requests, b.i, b.le,
             (SELECT count(*) FROM w WHERE w.window_start = n.window_start AND w.s <= b.le) AS cum
      FROM n, b),
c2 AS (SELECT *, coalesce(lag(cum) OVER (PARTITION BY window_start ORDER BY i), 0) AS below,
              coalesce(lag(le) OVER (PARTITION BY window_start ORDER BY i), 0.0) AS lower FROM c),
q AS (SELECT * FROM (VALUES (0.5), (0.95), (0.99)) v(q)),
pick AS (SELECT n.window_start, n.requests, q.q,
                (SELECT lower + (le - lower) * (q.q * n.requests - below) / (cum - below)
                 FROM c2 WHERE c2.window_start = n.window_start AND cum >= q.q * n.requests
                 ORDER BY i LIMIT 1) AS v
         FROM n, q)
SELECT window_start, requests,
       coalesce(max(v) FILTER (WHERE q = 0.5), 10.0) AS p50_s,
       coalesce(max(v) FILTER (WHERE q = 0.95), 10.0) AS p95_s,
       coalesce(max(v) FILTER (WHERE q = 0.99), 10.0) AS p99_s
FROM pick GROUP BY 1, 2
