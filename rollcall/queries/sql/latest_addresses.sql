-- The manual address rows at each patient's greatest date.
SELECT patient_id, postcode, modified_date
FROM patient_addresses
WHERE source_type = 'MANUAL' AND patient_id IS NOT NULL
QUALIFY modified_date = max(modified_date) OVER (PARTITION BY patient_id)
