WITH history AS (
    SELECT patient_id::VARCHAR AS patient_id, modified_date,
        translate(upper(replace(postcode, 'ß', 'SS')), ' ,', '') AS place
    FROM patient_addresses
    WHERE source_type = 'MANUAL' AND postcode <> ''
),
differences AS (
    SELECT *, translate(upper(replace(traced_value, 'ß', 'SS')), ' ,', '') AS place,
        translate(upper(replace(registry_value, 'ß', 'SS')), ' ,', '') AS held_place
    FROM postcode_different
)
SELECT batch_date, file_name, line_no, patient_id, traced_value AS traced_postcode,
    max(modified_date) FILTER (modified_date < batch_date + 1) AS seen_before,
    min(modified_date) FILTER (modified_date >= batch_date + 1) AS seen_after,
    CASE WHEN place = held_place THEN 'format' WHEN seen_after IS NOT NULL THEN 'registry_behind'
        WHEN seen_before IS NOT NULL THEN 'service_behind' ELSE 'never_recorded' END AS verdict
FROM differences
LEFT JOIN history USING (patient_id, place)
GROUP BY batch_date, file_name, line_no, patient_id, traced_value, place, held_place
