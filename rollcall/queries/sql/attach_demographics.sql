SELECT DISTINCT c.patient_id, first_name, last_name,
    date_of_birth AS birth_date, date_of_death AS death_date, gender
FROM exclude_test_patients c
LEFT JOIN patient_demographics d ON d.patient_id = c.patient_id AND source_type = 'MANUAL'
