SELECT patient_id::BIGINT AS patient_id,
    array_to_string([
        CASE WHEN regexp_matches(v, '["\r\n]') THEN '"' || replace(v, '"', '""') || '"'
            ELSE coalesce(v, '') END
        FOR v IN [patient_id, nhs_no, chi_no, hsc_no, first_name, last_name, birth_date,
            death_date, gender, postcode, hospital]
    ], ',') AS record
FROM snapshot_text
