-- Pairwise-complete Pearson correlations between the clinical counts.
WITH base AS (
  SELECT row_number() OVER () AS rid, time_in_hospital, num_lab_procedures, num_procedures, num_medications,
         number_outpatient, number_emergency, number_inpatient, number_diagnoses FROM encounters
), u AS (
  FROM base UNPIVOT INCLUDE NULLS (v FOR col IN (
    time_in_hospital, num_lab_procedures, num_procedures, num_medications,
    number_outpatient, number_emergency, number_inpatient, number_diagnoses))
), p AS (
  SELECT a.col AS col_a, b.col AS col_b, a.v::DOUBLE AS x, b.v::DOUBLE AS y
  FROM u a JOIN u b USING (rid) WHERE a.v IS NOT NULL AND b.v IS NOT NULL
)
SELECT col_a, col_b,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE greatest(-1, least(1, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS r
FROM p GROUP BY 1, 2
