SELECT * EXCLUDE (line_no, received_at, line, field_count)
FROM parsed_records
WHERE field_count >= 56
