-- Correlation of each clinical count with 30-day readmission, strongest first.
WITH base AS (
  SELECT CASE WHEN trim(readmitted, ' ' || chr(9)) = '<30' THEN 1.0 ELSE 0.0 END AS y,
         time_in_hospital, num_lab_procedures, num_procedures, num_medications,
         number_outpatient, number_emergency, number_inpatient, number_diagnoses
  FROM encounters WHERE readmitted IS NOT NULL
), u AS (
  FROM base UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    time_in_hospital, num_lab_procedures, num_procedures, num_medications,
    number_outpatient, number_emergency, number_inpatient, number_diagnoses))
), c AS (
  SELECT column_name,
         CASE WHEN count(v) < 2 OR stddev_samp(v) = 0 OR stddev_samp(y) FILTER (WHERE v IS NOT NULL) = 0 THEN NULL
              ELSE covar_samp(v, y) FILTER (WHERE v IS NOT NULL)
                   / (stddev_samp(v) * stddev_samp(y) FILTER (WHERE v IS NOT NULL)) END AS r
  FROM u GROUP BY 1
)
SELECT column_name, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name) AS rank FROM c
