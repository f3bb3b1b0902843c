WITH usable AS (
    SELECT * REPLACE (
        if(try_cast(traced_birth_date AS DATE)::VARCHAR = traced_birth_date,
            traced_birth_date, NULL) AS traced_birth_date,
        if(try_cast(traced_death_date AS DATE)::VARCHAR = traced_death_date,
            traced_death_date, NULL) AS traced_death_date
    )
    FROM traced_master_upsert
)
SELECT patient_id::BIGINT AS patient_id,
    coalesce(c.nhs_no, traced_nhs_no) AS nhs_no,
    coalesce(c.first_name, traced_first_name) AS first_name,
    coalesce(c.last_name, traced_last_name) AS last_name,
    coalesce(c.birth_date, traced_birth_date) AS birth_date,
    coalesce(c.death_date, traced_death_date) AS death_date,
    coalesce(c.gender, traced_gender) AS gender,
    coalesce(c.postcode, traced_postcode) AS postcode,
    list_count([
        if(c.nhs_no IS NULL, traced_nhs_no, NULL),
        if(c.first_name IS NULL, traced_first_name, NULL),
        if(c.last_name IS NULL, traced_last_name, NULL),
        if(c.birth_date IS NULL, traced_birth_date, NULL),
        if(c.death_date IS NULL, traced_death_date, NULL),
        if(c.gender IS NULL, traced_gender, NULL),
        if(c.postcode IS NULL, traced_postcode, NULL)
    ])::BIGINT AS filled_fields,
    last_batch AS traced_on
FROM current_rows c
LEFT JOIN usable USING (patient_id)
