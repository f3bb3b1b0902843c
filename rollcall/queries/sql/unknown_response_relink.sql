SELECT r.batch_date, r.file_name, r.line_no, r.patient_id AS received_id,
    count(DISTINCT s.patient_id) AS candidates,
    if(candidates = 1, max(s.patient_id), NULL) AS patient_id
FROM repaired_records r
JOIN response_quarantine USING (file_name, line_no)
LEFT JOIN snapshot_rows s ON s.batch_date = r.batch_date AND s.nhs_no = r.traced_nhs_no
    AND s.birth_date = r.traced_birth_date
WHERE reason = 'unknown_id'
GROUP BY r.batch_date, r.file_name, r.line_no, r.patient_id
