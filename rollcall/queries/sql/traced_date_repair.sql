SELECT file_name, line_no, field, raw_value, repaired, filled,
    coalesce(try_cast(repaired AS DATE)::VARCHAR = repaired, false) AS is_valid
FROM date_hyphenate
