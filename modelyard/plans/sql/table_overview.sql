-- Size and column makeup of the encounter extract.
SELECT
  (SELECT count(*) FROM encounters) AS rows,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounters')::INT AS columns,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounters'
     AND data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT'))::INT AS integer_columns,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounters' AND data_type = 'VARCHAR')::INT AS string_columns,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounters'
     AND data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
     AND column_name NOT IN ('line_no', 'encounter_id', 'patient_nbr'))::INT AS numeric_role,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounters' AND data_type = 'VARCHAR')::INT AS categorical_role
