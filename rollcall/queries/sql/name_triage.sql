-- DuckDB counts edits in bytes, so the names are first respelt in one-byte characters.
WITH names AS (
    SELECT batch_date, patient_id, u.*,
        upper(replace(traced_alias_first_name, 'ß', 'SS')) AS alias_first,
        upper(replace(traced_alias_last_name, 'ß', 'SS')) AS alias_last,
        array_to_string(list_distinct(string_split(
            u.first_name || u.last_name || u.traced_first_name || u.traced_last_name, ''
        )), '') AS alphabet,
        array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes
    FROM matched_records
    JOIN name_upper u USING (file_name, line_no)
    WHERE u.traced_first_name <> '' AND u.traced_last_name <> ''
)
SELECT batch_date, file_name, line_no, patient_id,
    levenshtein(
        translate(first_name, alphabet, bytes), translate(traced_first_name, alphabet, bytes)
    ) AS first_distance,
    levenshtein(
        translate(last_name, alphabet, bytes), translate(traced_last_name, alphabet, bytes)
    ) AS last_distance,
    CASE
        WHEN '' IN (first_name, last_name) THEN 'registry_blank'
        WHEN [first_name, last_name] = [traced_last_name, traced_first_name] THEN 'swapped'
        WHEN (first_distance = 0 OR first_name = alias_first)
            AND (last_distance = 0 OR last_name = alias_last) THEN 'alias'
        WHEN first_distance <= 2 AND last_distance <= 2 THEN 'near'
        ELSE 'other'
    END AS verdict
FROM names
WHERE first_distance + last_distance > 0
