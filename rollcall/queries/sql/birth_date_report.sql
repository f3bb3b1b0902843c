SELECT m.batch_date, row_no, m.patient_id, first_name, last_name, m.hospital, nhs_no,
    registry_value AS birth_date, traced_birth_date,
    message AS comment
FROM reported_findings
JOIN matched_records m USING (file_name, line_no)
WHERE report = 'DOB DIFF'
