SELECT d.* REPLACE (
    if(chosen, c.date_of_death, d.date_of_death) AS date_of_death,
    if(chosen, 2518, modified_user_id) AS modified_user_id,
    if(chosen, TIMESTAMP '2025-07-01', modified_date) AS modified_date
)
FROM patient_demographics d
LEFT JOIN latest_changes c ON c.patient_id = if(source_type = 'MANUAL', d.patient_id::VARCHAR, NULL)
