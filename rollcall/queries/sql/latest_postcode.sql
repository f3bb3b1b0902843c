SELECT DISTINCT patient_id, postcode
FROM exclude_test_patients
LEFT JOIN latest_addresses USING (patient_id)
