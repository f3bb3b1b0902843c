SELECT *, regexp_replace(raw_value, '[^0-9]', '', 'g') AS digits
FROM (
    SELECT file_name, line_no, traced_birth_date AS birth_date, traced_death_date AS death_date
    FROM response_field_select
) UNPIVOT (raw_value FOR field IN (birth_date, death_date))
