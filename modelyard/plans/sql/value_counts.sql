-- Count and share of each stored medical specialty value, NULL included.
WITH c AS (SELECT medical_specialty AS value, count(*) AS count FROM encounters GROUP BY 1)
SELECT value, count, count / sum(count) OVER () AS share,
       row_number() OVER (ORDER BY count DESC, value ASC NULLS LAST) AS rank
FROM c
