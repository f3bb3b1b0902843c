-- The full records with both dates repaired.
SELECT r.* EXCLUDE (record_no, line, field_count)
        REPLACE (b.repaired AS traced_birth_date, d.repaired AS traced_death_date),
    b.filled AS birth_filled, b.is_valid AS birth_is_valid,
    d.filled AS death_filled, d.is_valid AS death_is_valid
FROM parsed_records r
LEFT JOIN (FROM traced_date_repair WHERE field = 'birth_date') b USING (file_name, line_no)
LEFT JOIN (FROM traced_date_repair WHERE field = 'death_date') d USING (file_name, line_no)
WHERE field_count >= 56
