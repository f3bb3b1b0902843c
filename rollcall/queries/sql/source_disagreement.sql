WITH said AS (
    SELECT patient_id, source_type, modified_date,
        unnest(['first_name', 'last_name', 'date_of_birth', 'date_of_death', 'gender']) AS field,
        unnest([first_name, last_name, date_of_birth::VARCHAR, date_of_death::VARCHAR,
            gender::VARCHAR]) AS value
    FROM patient_demographics
    UNION ALL
    SELECT patient_id, source_type, modified_date, 'postcode', postcode FROM patient_addresses
),
latest AS (
    SELECT patient_id, field,
        first(value ORDER BY modified_date DESC NULLS LAST, value DESC)
            FILTER (source_type = 'MANUAL') AS manual_value,
        first(value ORDER BY modified_date DESC NULLS LAST, value DESC)
            FILTER (source_type IS DISTINCT FROM 'MANUAL') AS other_value
    FROM said
    WHERE patient_id IS NOT NULL AND value <> ''
    GROUP BY ALL
)
SELECT patient_id, field, if(manual_value IS NULL, 'missing', 'different') AS kind,
    manual_value, other_value
FROM latest
WHERE CASE WHEN field LIKE '%name'
    THEN upper(replace(other_value, 'ß', 'SS'))
        <> upper(replace(coalesce(manual_value, ''), 'ß', 'SS'))
    ELSE other_value <> coalesce(manual_value, '') END
