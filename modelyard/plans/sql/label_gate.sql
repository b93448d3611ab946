-- Label check before training: rows, missing species, distinct species, verdict.
WITH t AS (SELECT CASE WHEN trim(species, ' ' || chr(9)) IN ('NA', '') THEN NULL
                       ELSE trim(species, ' ' || chr(9)) END AS s FROM penguin_obs)
SELECT count(*) AS rows, count(*) FILTER (WHERE s IS NULL) AS missing_labels, count(DISTINCT s) AS classes,
       count(*) >= 1 AND count(*) FILTER (WHERE s IS NULL) = 0 AND count(DISTINCT s) >= 2 AS passed
FROM t
