-- The non-empty response lines, split into fields and numbered from both ends of their file.
SELECT *,
    try_cast(regexp_extract(file_name, 'registry_audit_file_(\d{4}-\d\d-\d\d)', 1) AS DATE)
        AS batch_date,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS from_top,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS from_bottom,
    [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM response_lines
WHERE line <> ''
