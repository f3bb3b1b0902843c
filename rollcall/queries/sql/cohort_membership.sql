SELECT patient_id, bool_or(group_id = 123) AS in_123, bool_or(group_id = 141) AS in_141,
    CASE WHEN count(id) = 0 THEN 'no_patient_row' WHEN count(test) = 0 THEN 'flag_unset'
        WHEN min(test) THEN 'test_patient' ELSE 'included' END AS status
FROM cohort_filter
LEFT JOIN patients ON id = patient_id
WHERE patient_id IS NOT NULL
GROUP BY patient_id
