-- Patients' national numbers reduced to their digits.
SELECT patient_id, source_type, number_group_id,
    regexp_replace(number, '[^0-9]', '', 'g') AS digits,
    trim(digits, digits[1]) = '' AS is_filler
FROM patient_numbers
WHERE number_group_id IN (120, 121, 122) AND patient_id IS NOT NULL AND digits <> ''
