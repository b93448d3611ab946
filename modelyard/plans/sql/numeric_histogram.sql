-- Thirty equal-width bins per clinical measure, empty bins included.
WITH u AS (
  UNPIVOT (SELECT time_in_hospital, num_lab_procedures, num_medications, number_inpatient FROM encounters)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), s AS (
  SELECT column_name, min(v)::DOUBLE AS mn, max(v)::DOUBLE AS mx FROM u GROUP BY 1
), b AS (
  SELECT column_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s
), g AS (
  SELECT column_name, lo, (hi - lo) / 30 AS w, r.range AS bin FROM b, range(1, 31) r
), c AS (
  SELECT u.column_name, least(floor((v - lo) / ((hi - lo) / 30)) + 1, 30)::BIGINT AS bin, count(*) AS n
  FROM u JOIN b USING (column_name) GROUP BY 1, 2
)
SELECT g.column_name, g.bin::INT AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(n, 0) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
