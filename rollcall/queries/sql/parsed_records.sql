-- The lines between header and trailer, with their named fields. Lists count from 1.
SELECT file_name, line_no, from_top - 1 AS record_no, batch_date, received_at, line,
    len(fields) AS field_count,
    fields[2] AS patient_id,
    fields[1] AS trace_code,
    fields[4] AS traced_nhs_no,
    fields[38] AS traced_first_name,
    fields[36] AS traced_last_name,
    fields[42] AS traced_alias_first_name,
    fields[40] AS traced_alias_last_name,
    fields[30] AS traced_birth_date,
    fields[34] AS traced_death_date,
    fields[44] AS traced_gender,
    fields[56] AS traced_postcode,
    fields[46] AS traced_address_1,
    fields[48] AS traced_address_2,
    fields[50] AS traced_address_3,
    fields[52] AS traced_address_4,
    fields[54] AS traced_address_5
FROM split_lines
WHERE from_top > 1 AND from_bottom > 1
