SELECT DATE '2025-07-01' AS batch_date, 1001::BIGINT AS request_number,
    (ordinal + 449999) // 450000 AS file_no, ordinal,
    patient_id AS id, nhs_no, first_name AS forename, last_name AS surname,
    birth_date, death_date, gender AS sex, postcode
FROM numbered_text
