-- Top finished run of each experiment by its selection metric.
WITH r AS (
  SELECT run_id, experiment, started_at,
         CASE experiment WHEN 'diabetes_readmission' THEN 'val_f1' WHEN 'house_prices' THEN 'mae' ELSE 'accuracy' END AS metric,
         metrics
  FROM runs WHERE status = 'FINISHED'
    AND experiment IN ('penguins_multimodel', 'covertype_batches', 'diabetes_readmission', 'house_prices')
), v AS (SELECT *, metrics[metric] AS value FROM r)
SELECT experiment, run_id, metric, value FROM v WHERE value IS NOT NULL AND NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY experiment
                           ORDER BY CASE WHEN experiment = 'house_prices' THEN value ELSE -value END, started_at, run_id) = 1
