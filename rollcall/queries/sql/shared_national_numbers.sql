SELECT number_group_id, digits, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (source_type = 'MANUAL') AS manual_patients,
    min(patient_id) AS first_patient_id, max(patient_id) AS last_patient_id, is_filler
FROM national_digits
GROUP BY ALL
HAVING patient_count > 1
