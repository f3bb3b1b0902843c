WITH manual AS (SELECT * FROM patient_numbers WHERE source_type = 'MANUAL')
SELECT DISTINCT c.patient_id, nhs.number AS nhs_no, chi.number AS chi_no, hsc.number AS hsc_no
FROM exclude_test_patients c
LEFT JOIN manual nhs ON nhs.patient_id = c.patient_id AND nhs.number_group_id = 120
LEFT JOIN manual chi ON chi.patient_id = c.patient_id AND chi.number_group_id = 121
LEFT JOIN manual hsc ON hsc.patient_id = c.patient_id AND hsc.number_group_id = 122
