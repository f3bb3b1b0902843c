SELECT nullif(patient_id, '') AS id, nhs_no, first_name AS forename, last_name AS surname,
    birth_date, death_date, gender AS sex, postcode, batch_date, line_no
FROM snapshot_rows
