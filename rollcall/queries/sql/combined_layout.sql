SELECT patient_id, nhs_no, chi_no, hsc_no, first_name, last_name, birth_date, death_date, gender,
    postcode, hospital, NULL::VARCHAR AS spacer_1, NULL::VARCHAR AS spacer_2, COLUMNS('^trace')
FROM matched_records
