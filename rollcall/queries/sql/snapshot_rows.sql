-- The archived snapshot rows with blanks null.
SELECT batch_date, line_no, patient_id,
    nullif(COLUMNS(* EXCLUDE (batch_date, line_no, patient_id)), '')
FROM audit_snapshots
