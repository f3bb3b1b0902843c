SELECT 'registry_audit_file_' || batch_date AS batch_name, * EXCLUDE (batch_date)
FROM request_export
