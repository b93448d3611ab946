-- Version serving should load: champion alias, else highest Production, else highest.
WITH v AS (SELECT DISTINCT * FROM model_versions),
p AS (SELECT *, CASE WHEN alias = 'champion' THEN 2 WHEN stage = 'Production' THEN 1 ELSE 0 END AS pr FROM v)
SELECT model_name, version, run_id, CASE pr WHEN 2 THEN 'alias' WHEN 1 THEN 'stage' ELSE 'latest' END AS rule
FROM p QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY pr DESC, version DESC) = 1
