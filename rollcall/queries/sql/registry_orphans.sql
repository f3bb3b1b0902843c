WITH broken (table_name, column_name, missing_id) AS (
    SELECT 'group_patients', 'patient_id', patient_id
    FROM group_patients ANTI JOIN patients ON id = patient_id
    UNION ALL
    SELECT 'patient_numbers', 'patient_id', patient_id
    FROM patient_numbers ANTI JOIN patients ON id = patient_id
    UNION ALL
    SELECT 'patient_demographics', 'patient_id', patient_id
    FROM patient_demographics ANTI JOIN patients ON id = patient_id
    UNION ALL
    SELECT 'patient_addresses', 'patient_id', patient_id
    FROM patient_addresses ANTI JOIN patients ON id = patient_id
    UNION ALL
    SELECT 'group_patients', 'group_id', group_id
    FROM group_patients ANTI JOIN care_groups ON id = group_id
    UNION ALL
    SELECT 'patient_numbers', 'number_group_id', number_group_id
    FROM patient_numbers ANTI JOIN care_groups ON id = number_group_id
)
SELECT *, count(*) AS row_count FROM broken GROUP BY ALL
