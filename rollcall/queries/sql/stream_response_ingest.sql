SELECT file_name, line_no, batch_date, received_at,
    if(field_count >= 56, 'landed', 'quarantined') AS status,
    f.trace_code, f.patient_id, f.traced_nhs_no
FROM parsed_records
LEFT JOIN response_field_select f USING (file_name, line_no)
