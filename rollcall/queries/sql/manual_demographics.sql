-- The demographics rows that staff typed in, with their ids as text.
SELECT * REPLACE (patient_id::VARCHAR AS patient_id)
FROM patient_demographics
WHERE source_type = 'MANUAL' AND patient_id IS NOT NULL
