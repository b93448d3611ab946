-- Summary statistics of the clinical integer columns.
WITH u AS (
  FROM encounters UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    admission_type_id, discharge_disposition_id, admission_source_id, time_in_hospital, num_lab_procedures,
    num_procedures, num_medications, number_outpatient, number_emergency, number_inpatient, number_diagnoses))
)
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v)::DOUBLE AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v)::DOUBLE AS max
FROM u GROUP BY 1
