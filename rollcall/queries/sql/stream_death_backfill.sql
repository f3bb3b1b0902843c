WITH newest AS (
    SELECT patient_id, date_of_death, received_at
    FROM death_date_changes
    JOIN response_lines USING (file_name, line_no)
    WHERE chosen
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY patient_id)
)
SELECT d.* REPLACE (
    n.date_of_death AS date_of_death, 2518::BIGINT AS modified_user_id, received_at AS modified_date
)
FROM patient_demographics d
JOIN newest n ON n.patient_id = d.patient_id::VARCHAR
WHERE source_type = 'MANUAL' AND d.date_of_death IS NULL
