SELECT batch_date, file_name, line_no, patient_id, traced_death_date AS traced_value,
    death_filled AS filled,
    if(death_is_valid, try_cast(traced_death_date AS DATE), NULL) AS date_of_death,
    death_is_valid AND 1 = row_number() OVER (
        PARTITION BY batch_date, patient_id, death_is_valid ORDER BY file_name DESC, line_no DESC
    ) AS chosen
FROM matched_records
WHERE traced_death_date IS NOT NULL AND death_date IS NULL
