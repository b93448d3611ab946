-- Most accurate finished penguin run per model type, with its registered version.
WITH r AS (SELECT run_id, model_type, started_at, metrics['accuracy'] AS accuracy FROM runs
           WHERE experiment = 'penguins_multimodel' AND status = 'FINISHED'),
top AS (SELECT * FROM r WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)
        QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY accuracy DESC, started_at, run_id) = 1)
SELECT model_type, top.run_id, accuracy, (SELECT max(version) FROM model_versions v WHERE v.run_id = top.run_id) AS version
FROM top
