WITH unsent AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY line_no) AS ordinal
    FROM request_column_map
    ANTI JOIN logged_batches USING (batch_date)
)
SELECT batch_date, 1000 + dense_rank() OVER (ORDER BY batch_date) AS request_number,
    (ordinal + 449999) // 450000 AS file_no, ordinal, * EXCLUDE (batch_date, line_no, ordinal)
FROM unsent
