SELECT * EXCLUDE (record_no, batch_date, received_at, line, field_count)
FROM parsed_records
WHERE field_count >= 56
