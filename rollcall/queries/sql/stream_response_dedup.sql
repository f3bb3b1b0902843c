SELECT file_name, line_no, batch_date, received_at, patient_id, count(*) OVER same_text AS copies
FROM parsed_records
WHERE field_count >= 56 AND batch_date IS NOT NULL
WINDOW same_text AS (PARTITION BY batch_date, line)
QUALIFY 1 = row_number() OVER (same_text ORDER BY received_at, file_name, line_no)
