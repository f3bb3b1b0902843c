-- DuckDB counts edits in bytes, so each pair is first respelt in one-byte characters.
WITH differences AS (
    SELECT f.*, is_valid, filled, registry_value AS held, traced_value AS traced,
        array_to_string(list_distinct(string_split(held || traced, '')), '') AS alphabet,
        array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes
    FROM reconcile f
    LEFT JOIN traced_date_repair d
        ON d.file_name = f.file_name AND d.line_no = f.line_no AND d.field = f.category
    WHERE kind = 'different' AND category <> 'name'
)
SELECT batch_date, file_name, line_no, patient_id, category, registry_value, traced_value,
    CASE
        WHEN replace(upper(replace(held, 'ß', 'SS')), ' ', '')
            = replace(upper(replace(traced, 'ß', 'SS')), ' ', '') THEN 'format'
        WHEN NOT is_valid THEN 'bad_date'
        WHEN filled = 'month_day' AND held[:4] = traced[:4]
            OR filled = 'day' AND held[:7] = traced[:7] THEN 'incomplete_date'
        WHEN is_valid AND held = traced[:4] || traced[8:10] || traced[5:7] THEN 'day_month_swap'
        WHEN category <> 'gender' AND 1 = damerau_levenshtein(
            translate(held, alphabet, bytes), translate(traced, alphabet, bytes)
        ) THEN 'one_slip'
        ELSE 'other'
    END AS cause
FROM differences
