SELECT patient_id, min(batch_date) OVER patient AS first_batch,
    max(batch_date) OVER patient AS last_batch, count(DISTINCT batch_date) OVER patient AS batches,
    COLUMNS('^trace')
FROM matched_records
WHERE traced_nhs_no IS NOT NULL
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY 1 = row_number() OVER (patient ORDER BY batch_date DESC, file_name DESC, line_no DESC)
