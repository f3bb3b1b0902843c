SELECT patient_id, number_group_id AS group_id,
    (SELECT min(name) FROM care_groups WHERE id = number_group_id AND type = 'HOSPITAL')
        AS hospital,
    created_date
FROM patient_numbers
WHERE number_group_id IN (SELECT id FROM care_groups WHERE type = 'HOSPITAL')
