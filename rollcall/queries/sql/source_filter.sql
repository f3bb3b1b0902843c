SELECT 'patient_numbers' AS table_name, *
FROM patient_numbers
WHERE source_type = 'MANUAL'
UNION ALL BY NAME
SELECT 'patient_demographics' AS table_name, *
FROM patient_demographics
WHERE source_type = 'MANUAL'
UNION ALL BY NAME
SELECT 'patient_addresses' AS table_name, *
FROM patient_addresses
WHERE source_type = 'MANUAL'
