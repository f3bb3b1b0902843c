SELECT batch_date, file_name, line_no, patient_id, nhs_no, chi_no, hsc_no, first_name, last_name,
    birth_date, death_date, gender, postcode, hospital
FROM matched_records
