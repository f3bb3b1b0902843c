-- Each full record beside the last row of its patient in its batch.
SELECT * FROM last_row_per_id JOIN repaired_records USING (batch_date, patient_id)
