SELECT DISTINCT patient_id, nhs_no, chi_no, hsc_no, first_name, last_name, birth_date, death_date,
    gender, postcode, hospital
FROM attach_identifiers
JOIN attach_demographics USING (patient_id)
JOIN latest_postcode USING (patient_id)
LEFT JOIN latest_hospital USING (patient_id)
