SELECT file_name, line_no, batch_date,
    CASE WHEN field_count < 56 THEN 'short_record' WHEN batch_date IS NULL THEN 'no_batch'
        ELSE 'unknown_id' END AS reason,
    field_count, patient_id, line
FROM parsed_records
ANTI JOIN matched_records USING (file_name, line_no)
