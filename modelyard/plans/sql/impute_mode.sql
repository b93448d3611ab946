-- Medical specialty with missing values filled by the most frequent known value.
WITH t AS (
  SELECT line_no, CASE WHEN trim(medical_specialty, ' ' || chr(9)) <> '?'
                       THEN trim(medical_specialty, ' ' || chr(9)) END AS s FROM encounters
), m AS (
  SELECT s FROM t WHERE s IS NOT NULL GROUP BY s ORDER BY count(*) DESC, s ASC LIMIT 1
)
SELECT line_no, coalesce(s, (SELECT s FROM m)) AS medical_specialty FROM t
