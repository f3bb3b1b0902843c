SELECT nullif(patient_id, '') AS id, nhs_no, first_name AS forename, last_name AS surname,
    birth_date, death_date, gender AS sex, postcode,
    CASE WHEN answers > 0 THEN 'untraced' ELSE 'unanswered' END AS reason
FROM last_row_per_id
JOIN latest_batch USING (batch_date)
LEFT JOIN answer_counts USING (batch_date, patient_id)
WHERE coalesce(found, 0) = 0
