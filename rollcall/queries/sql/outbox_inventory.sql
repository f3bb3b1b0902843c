WITH arrived AS (
    SELECT file_name, min(received_at) AS received_at,
        try_cast(regexp_extract(file_name, 'registry_audit_file_(\d{4}-\d\d-\d\d)', 1) AS DATE)
            AS batch_date
    FROM response_lines
    GROUP BY file_name
),
contents AS (
    SELECT file_name, list(line ORDER BY line_no) AS texts FROM parsed_records GROUP BY file_name
),
trailers AS (
    SELECT file_name, try_cast(fields[3] AS BIGINT) AS declared_records
    FROM split_lines
    WHERE from_bottom = 1 AND from_top > 1 AND fields[1] = 'TRL'
        AND regexp_full_match(fields[3], '[0-9]{1,18}')
)
SELECT file_name, batch_date, coalesce(batch_date IN (FROM latest_batch), false) AS is_latest,
    received_at, coalesce(len(texts), 0) AS records, declared_records,
    coalesce(declared_records = records, false) AS is_complete,
    (SELECT min(o.file_name) FROM contents o WHERE o.texts = c.texts AND o.file_name < c.file_name)
        AS copy_of
FROM arrived
LEFT JOIN contents c USING (file_name)
LEFT JOIN trailers USING (file_name)
