-- Share readmitted within 30 days per age bracket and per race.
WITH t AS (
  SELECT age, race, CASE WHEN trim(readmitted, ' ' || chr(9)) = '<30' THEN 1 ELSE 0 END AS y
  FROM encounters WHERE readmitted IS NOT NULL
), u AS (
  SELECT 'age' AS column_name, age AS value, y FROM t UNION ALL SELECT 'race', race, y FROM t
)
SELECT column_name, value, count(*) AS rows, avg(y) AS rate
FROM u WHERE value IS NOT NULL AND value <> '?' GROUP BY 1, 2
