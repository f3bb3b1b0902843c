SELECT m.batch_date, row_no, m.patient_id, first_name, last_name, m.hospital, nhs_no,
    traced_first_name, traced_last_name, traced_alias_first_name, traced_alias_last_name,
    message AS comment
FROM reported_findings
JOIN matched_records m USING (file_name, line_no)
WHERE report = 'NAME DIFF'
