SELECT patient_id, id AS group_id, name AS hospital, created_date,
    count(DISTINCT id) OVER (PARTITION BY patient_id) AS hospitals
FROM patient_numbers
JOIN care_groups ON id = number_group_id AND type = 'HOSPITAL'
WHERE patient_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id ORDER BY created_date DESC NULLS FIRST, name NULLS LAST, id
)
