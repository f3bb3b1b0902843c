WITH withdrawn AS (
    SELECT ltrim(trim(patient_id, ' '), '0') AS patient FROM audit_snapshots WHERE patient <> ''
    EXCEPT
    SELECT patient_id::VARCHAR FROM group_patients WHERE group_id IN (123, 141)
),
owned AS (
    SELECT 'audit_snapshots' AS table_name, 'registry_audit_file_' || batch_date AS source_name,
        ltrim(trim(patient_id, ' '), '0') AS owner
    FROM audit_snapshots
    UNION ALL
    SELECT 'response_lines', file_name, ltrim(trim(coalesce(k.patient_id, r.patient_id), ' '), '0')
    FROM response_lines
    LEFT JOIN parsed_records r USING (file_name, line_no)
    LEFT JOIN unknown_response_relink k USING (file_name, line_no)
),
counted AS (
    SELECT table_name, source_name, count(patient) AS rows_removed,
        count(*) - count(patient) AS rows_kept, count(DISTINCT patient) AS patients_removed
    FROM owned LEFT JOIN withdrawn ON owner = patient
    GROUP BY ALL
)
SELECT counted.*, i.declared_records - least(i.declared_records, rows_removed) AS declared_records
FROM counted
LEFT JOIN outbox_inventory i ON table_name = 'response_lines' AND source_name = i.file_name
