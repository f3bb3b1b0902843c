WITH steps AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_date
    FROM (SELECT DISTINCT batch_date FROM audit_snapshots)
    QUALIFY previous_date IS NOT NULL
),
cells AS (
    FROM (SELECT patient_id AS id, * FROM last_row_per_id)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (batch_date, id))))
),
newer AS (SELECT steps.*, id, field, value FROM steps JOIN cells USING (batch_date)),
older AS (
    SELECT steps.*, id, field, value FROM steps JOIN cells ON cells.batch_date = previous_date
)
SELECT batch_date, previous_date, id AS patient_id, field,
    CASE WHEN older.id IS NULL THEN 'added' WHEN newer.id IS NULL THEN 'removed' ELSE 'edited' END
        AS change,
    nullif(older.value, '') AS old_value, nullif(newer.value, '') AS new_value
FROM older
FULL JOIN newer USING (batch_date, previous_date, id, field)
WHERE older.value IS DISTINCT FROM newer.value AND (change = 'edited' OR field = 'patient_id')
