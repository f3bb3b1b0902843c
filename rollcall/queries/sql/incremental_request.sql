WITH today AS (
    SELECT DISTINCT * EXCLUDE (batch_date, request_number, file_no, ordinal) FROM request_export
),
earlier AS (
    SELECT * EXCLUDE (batch_date, line_no)
    FROM request_column_map
    JOIN latest_batch USING (batch_date)
),
unequal AS ((FROM today EXCEPT FROM earlier) UNION (FROM earlier EXCEPT FROM today))
SELECT *, CASE WHEN id IN (SELECT id FROM earlier) THEN 'changed' ELSE 'new' END AS reason
FROM today
WHERE id IN (SELECT id FROM unequal)
