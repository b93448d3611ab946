-- Display names of logged penguin and forest-cover class codes.
WITH l AS (SELECT DISTINCT ON (request_id) * FROM inference_log
           WHERE model_name LIKE 'penguins\_%' ESCAPE '\' OR model_name = 'covertype-model')
SELECT request_id, model_name, prediction,
       CASE WHEN prediction IS NULL THEN NULL
            WHEN model_name LIKE 'penguins\_%' ESCAPE '\' AND prediction::BIGINT = 0 THEN 'Adelie'
            WHEN model_name LIKE 'penguins\_%' ESCAPE '\' AND prediction::BIGINT = 1 THEN 'Chinstrap'
            WHEN model_name LIKE 'penguins\_%' ESCAPE '\' AND prediction::BIGINT = 2 THEN 'Gentoo'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 1 THEN 'Spruce/Fir'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 2 THEN 'Lodgepole Pine'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 3 THEN 'Ponderosa Pine'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 4 THEN 'Cottonwood/Willow'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 5 THEN 'Aspen'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 6 THEN 'Douglas-fir'
            WHEN model_name = 'covertype-model' AND prediction::BIGINT = 7 THEN 'Krummholz'
            ELSE 'Clase ' || trunc(prediction)::BIGINT::VARCHAR END AS label_name
FROM l
