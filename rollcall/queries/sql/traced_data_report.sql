SELECT batch_date,
    row_number() OVER (PARTITION BY batch_date ORDER BY file_name, line_no) AS row_no,
    file_name, line_no, patient_id, nhs_no, chi_no, hsc_no, first_name, last_name, birth_date,
    death_date, gender, postcode, hospital, COLUMNS('^trace')
FROM matched_records
