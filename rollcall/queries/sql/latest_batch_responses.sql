SELECT *
FROM response_lines
WHERE try_cast(regexp_extract(file_name, 'registry_audit_file_(\d{4}-\d\d-\d\d)', 1) AS DATE)
    IN (FROM latest_batch)
