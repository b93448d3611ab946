-- CPU seconds per second and latest resident memory per pod and five-minute window.
WITH s AS (SELECT DISTINCT ON (series, metric, sample_ts) * FROM resource_samples),
cpu AS (SELECT series, sample_ts, value,
               lag(value) OVER (PARTITION BY series ORDER BY sample_ts) AS prev
        FROM s WHERE metric = 'process_cpu_seconds_total'),
cpu_w AS (SELECT series, to_timestamp(floor(epoch(sample_ts) / 300) * 300) AS window_start,
                 sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END) / 300.0
                   AS cpu_per_second
          FROM cpu GROUP BY 1, 2),
mem_w AS (SELECT series, to_timestamp(floor(epoch(sample_ts) / 300) * 300) AS window_start,
                 arg_max(value, sample_ts) AS memory_bytes
          FROM s WHERE metric = 'process_resident_memory_bytes' GROUP BY 1, 2)
SELECT coalesce(cpu_w.series, mem_w.series) AS series, coalesce(cpu_w.window_start, mem_w.window_start) AS window_start,
       cpu_per_second, memory_bytes
FROM cpu_w FULL OUTER JOIN mem_w ON cpu_w.series = mem_w.series AND cpu_w.window_start = mem_w.window_start
