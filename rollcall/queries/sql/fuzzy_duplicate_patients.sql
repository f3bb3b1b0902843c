-- DuckDB counts edits in bytes, so each pair is first respelt in one-byte characters.
WITH named AS (
    SELECT patient_id, date_of_birth,
        upper(replace(first_name || ' ' || last_name, 'ß', 'SS')) AS full_name
    FROM patient_demographics
    WHERE source_type = 'MANUAL' AND first_name <> '' AND last_name <> ''
),
pairs AS (
    SELECT a.patient_id AS patient_a, b.patient_id AS patient_b, a.full_name AS x, b.full_name AS y,
        array_to_string(list_distinct(string_split(x || y, '')), '') AS alphabet,
        array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes
    FROM named a
    JOIN named b ON a.date_of_birth = b.date_of_birth AND a.patient_id < b.patient_id
)
SELECT patient_a, patient_b,
    min(levenshtein(translate(x, alphabet, bytes), translate(y, alphabet, bytes))) AS distance
FROM pairs
GROUP BY ALL
HAVING distance <= 2
