-- Missing values (NULL or exactly '?') per column of the encounter extract.
WITH u AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM encounters)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (line_no, encounter_id, patient_nbr, race, gender, age, weight, admission_type_id, discharge_disposition_id, admission_source_id, time_in_hospital, payer_code, medical_specialty, num_lab_procedures, num_procedures, num_medications, number_outpatient, number_emergency, number_inpatient, diag_1, diag_2, diag_3, number_diagnoses, max_glu_serum, a1cresult, insulin, change, diabetesmed, readmitted))
), c AS (
  SELECT column_name, count(*) FILTER (WHERE v IS NULL OR v = '?') AS nulls, count(*) AS n FROM u GROUP BY 1
)
SELECT column_name, nulls, nulls / n AS share,
       row_number() OVER (ORDER BY nulls DESC, column_name) AS rank
FROM c WHERE nulls > 0
