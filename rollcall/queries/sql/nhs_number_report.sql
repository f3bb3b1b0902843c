SELECT m.batch_date, row_no, m.patient_id, first_name, last_name, m.hospital, nhs_no,
    chi_no, hsc_no, traced_nhs_no,
    message AS comment
FROM reported_findings
JOIN matched_records m USING (file_name, line_no)
WHERE report = 'NHS NUM DIFF'
