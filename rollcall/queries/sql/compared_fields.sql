-- Both sides of each compared field of each matched record, names upper-cased.
SELECT batch_date, file_name, line_no, trace_code,
    unnest(['nhs_no', 'first_name', 'last_name', 'birth_date', 'death_date', 'gender', 'postcode'])
        AS field,
    nullif(unnest([nhs_no, u.first_name, u.last_name, birth_date, death_date, gender,
        postcode]), '') AS held,
    nullif(unnest([traced_nhs_no, u.traced_first_name, u.traced_last_name, traced_birth_date,
        traced_death_date, traced_gender, traced_postcode]), '') AS traced
FROM matched_records
JOIN name_upper u USING (file_name, line_no)
