-- Log rows not served by the champion alias, missing alias included.
SELECT request_id, model_name, model_alias FROM inference_log WHERE model_alias IS DISTINCT FROM 'champion'
