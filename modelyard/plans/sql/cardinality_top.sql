-- Distinct non-missing values per text column, top 20 columns.
WITH u AS (
  FROM encounters UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    race, gender, age, weight, payer_code, medical_specialty, diag_1, diag_2, diag_3,
    max_glu_serum, a1cresult, insulin, change, diabetesmed, readmitted))
), c AS (
  SELECT column_name, count(DISTINCT v) FILTER (WHERE v <> '?') AS distinct_values FROM u GROUP BY 1
)
SELECT column_name, distinct_values, row_number() OVER (ORDER BY distinct_values DESC, column_name) AS rank
FROM c QUALIFY rank <= 20
