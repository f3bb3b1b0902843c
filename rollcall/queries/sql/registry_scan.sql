SELECT 'patients' AS table_name, * FROM patients
UNION ALL BY NAME
SELECT 'care_groups' AS table_name, * FROM care_groups
UNION ALL BY NAME
SELECT 'group_patients' AS table_name, * FROM group_patients
UNION ALL BY NAME
SELECT 'patient_numbers' AS table_name, * FROM patient_numbers
UNION ALL BY NAME
SELECT 'patient_demographics' AS table_name, * FROM patient_demographics
UNION ALL BY NAME
SELECT 'patient_addresses' AS table_name, * FROM patient_addresses
