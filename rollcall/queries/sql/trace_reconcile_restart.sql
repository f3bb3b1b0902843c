WITH outputs AS (
    SELECT report AS output_name, coalesce(row_count, 0) AS row_count, NULL AS changed_rows
    FROM (SELECT DISTINCT report FROM report_headings)
    LEFT JOIN (FROM report_write JOIN latest_batch USING (batch_date)) USING (report)
    UNION ALL
    SELECT 'patient_demographics', (SELECT count(*) FROM patient_demographics), count(*)
    FROM (FROM death_date_backfill EXCEPT ALL FROM patient_demographics)
)
SELECT unnest(['stopped', 'restarted', 'repeated']) AS moment, output_name, row_count,
    unnest([0, 1, 1]) * changed_rows AS changed_rows
FROM outputs
