SELECT DISTINCT patient_id
FROM cohort_filter
WHERE patient_id IN (SELECT id FROM patients WHERE NOT test)
