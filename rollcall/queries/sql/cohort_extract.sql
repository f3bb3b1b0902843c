SELECT
    row_number() OVER (
        ORDER BY patient_id, nhs_no NULLS FIRST, chi_no NULLS FIRST, hsc_no NULLS FIRST,
            first_name NULLS FIRST, last_name NULLS FIRST, birth_date::VARCHAR NULLS FIRST,
            death_date::VARCHAR NULLS FIRST, gender::VARCHAR NULLS FIRST, postcode NULLS FIRST,
            hospital NULLS FIRST
    ) AS ordinal,
    *
FROM strip_commas
