WITH pairs AS (
    SELECT *
    FROM repaired_records
    JOIN latest_batch USING (batch_date)
    JOIN current_rows USING (patient_id)
),
sides AS (
    SELECT batch_date, file_name, line_no, patient_id, hospital,
        unnest(['nhs_number', 'birth_date', 'death_date', 'gender', 'postcode']) AS category,
        unnest(['NHS number', 'Date of birth', 'Date of death', 'Gender', 'Postcode']) AS label,
        unnest([nhs_no, birth_date, death_date, gender, postcode]) AS held,
        unnest([traced_nhs_no, traced_birth_date, traced_death_date, traced_gender,
            traced_postcode]) AS traced,
        unnest([NULL, birth_filled, death_filled, NULL, NULL]) AS filled
    FROM pairs
)
SELECT batch_date, file_name, line_no, patient_id, hospital, category,
    if(held IS NULL, 'missing', 'different') AS kind,
    held AS registry_value, traced AS traced_value,
    label || if(held IS NULL, ' missing in registry', ' different') AS message
FROM sides
WHERE traced <> coalesce(held, '')
UNION ALL
SELECT batch_date, file_name, line_no, patient_id, hospital, category, 'filled_' || filled, NULL,
    traced, 'Auto filled ' || replace(filled, '_', ' and ')
FROM sides
WHERE filled IS NOT NULL
UNION ALL
SELECT batch_date, file_name, line_no, patient_id, hospital, 'name', 'different', NULL, NULL,
    'Both names different'
FROM pairs
WHERE upper(replace(traced_first_name, 'ß', 'SS'))
        <> upper(replace(coalesce(first_name, ''), 'ß', 'SS'))
    AND upper(replace(traced_last_name, 'ß', 'SS'))
        <> upper(replace(coalesce(last_name, ''), 'ß', 'SS'))
