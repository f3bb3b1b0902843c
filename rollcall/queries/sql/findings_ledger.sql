WITH checked AS (
    SELECT patient_id, batch_date, row_number() OVER in_time AS check_no,
        lead(batch_date) OVER in_time AS next_check
    FROM answer_counts
    WHERE found > 0
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY batch_date)
),
islands AS (
    SELECT *,
        check_no - row_number() OVER (PARTITION BY patient_id, category ORDER BY check_no) AS island
    FROM checked
    JOIN (SELECT DISTINCT patient_id, batch_date, category FROM discrepancies)
        USING (patient_id, batch_date)
)
SELECT patient_id, category,
    row_number() OVER (PARTITION BY patient_id, category ORDER BY island) AS episode,
    min(batch_date) AS opened, max(batch_date) AS last_seen,
    last(next_check ORDER BY batch_date) AS closed, count(*) AS checks
FROM islands
GROUP BY patient_id, category, island
