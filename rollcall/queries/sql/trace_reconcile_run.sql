SELECT f.*,
    category = 'death_date' AND kind = 'missing' AND EXISTS (
        FROM latest_changes c
        JOIN manual_demographics USING (patient_id)
        WHERE c.file_name = f.file_name AND c.line_no = f.line_no
    ) AS backfilled
FROM reported_findings f
JOIN latest_batch USING (batch_date)
