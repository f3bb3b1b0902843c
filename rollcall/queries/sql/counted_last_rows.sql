-- Each patient's last row in each batch, with their number of rows there.
SELECT * EXCLUDE (line_no), count(*) OVER patient AS row_count
FROM snapshot_rows
WINDOW patient AS (PARTITION BY batch_date, patient_id)
QUALIFY line_no = max(line_no) OVER patient
