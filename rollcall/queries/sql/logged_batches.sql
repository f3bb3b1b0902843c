-- The log lines that name a batch.
SELECT line_no,
    try_cast(regexp_extract(line, 'registry_audit_file_(\d{4}-\d\d-\d\d)', 1) AS DATE) AS batch_date
FROM run_log
WHERE batch_date IS NOT NULL
