SELECT file_name, line_no,
    upper(replace(coalesce(first_name, ''), 'ß', 'SS')) AS first_name,
    upper(replace(coalesce(last_name, ''), 'ß', 'SS')) AS last_name,
    upper(replace(coalesce(traced_first_name, ''), 'ß', 'SS')) AS traced_first_name,
    upper(replace(coalesce(traced_last_name, ''), 'ß', 'SS')) AS traced_last_name
FROM matched_records
