WITH numbers AS (
    SELECT DISTINCT patient_id AS id, number_group_id AS kind, number
    FROM patient_numbers
    WHERE source_type = 'MANUAL'
),
details AS (
    SELECT DISTINCT patient_id AS id, first_name, last_name, date_of_birth, date_of_death, gender
    FROM patient_demographics
    WHERE source_type = 'MANUAL'
),
places AS (SELECT DISTINCT patient_id AS id, postcode FROM latest_addresses)
SELECT patient_id,
    (SELECT count(*) FROM numbers WHERE id = patient_id AND kind = 120) AS nhs_numbers,
    (SELECT count(*) FROM numbers WHERE id = patient_id AND kind = 121) AS chi_numbers,
    (SELECT count(*) FROM numbers WHERE id = patient_id AND kind = 122) AS hsc_numbers,
    (SELECT count(*) FROM details WHERE id = patient_id) AS demographics,
    (SELECT count(*) FROM places WHERE id = patient_id) AS postcodes,
    count(*) AS extract_rows
FROM distinct_extract
GROUP BY patient_id
HAVING count(*) > 1
