-- Next versions of the readmission model for finished, unregistered runs.
WITH c AS (SELECT run_id, started_at FROM runs
           WHERE experiment = 'diabetes_readmission' AND status = 'FINISHED'
             AND run_id NOT IN (SELECT run_id FROM model_versions))
SELECT 'diabetes-readmission-model' AS model_name,
       ((SELECT coalesce(max(version), 0) FROM model_versions WHERE model_name = 'diabetes-readmission-model')
        + row_number() OVER (ORDER BY started_at, run_id))::INT AS version,
       run_id, 'None' AS stage
FROM c
