-- First five lines of the extract in file order.
SELECT line_no, encounter_id, patient_nbr, readmitted FROM encounters ORDER BY line_no LIMIT 5
