WITH said AS (
    SELECT batch_date, patient_id, file_name, line_no, traced_nhs_no,
        upper(replace(traced_first_name, 'ß', 'SS')) AS traced_first_name,
        upper(replace(traced_last_name, 'ß', 'SS')) AS traced_last_name,
        traced_birth_date, traced_death_date, traced_gender, traced_postcode
    FROM matched_records
)
SELECT batch_date, patient_id, field, count(*) AS answers, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY file_name, line_no) AS earliest_value,
    last(value ORDER BY file_name, line_no) AS latest_value
FROM said UNPIVOT (value FOR field IN (COLUMNS('^traced')))
GROUP BY ALL
HAVING distinct_values > 1
