SELECT batch_date, row_number() OVER (PARTITION BY batch_date ORDER BY line_no) AS record_no,
    nullif(patient_id, '') AS patient_id, * EXCLUDE (batch_date, line_no, patient_id)
FROM snapshot_rows
