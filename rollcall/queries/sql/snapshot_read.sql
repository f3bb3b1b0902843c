SELECT * REPLACE (nullif(patient_id, '') AS patient_id) FROM counted_last_rows
