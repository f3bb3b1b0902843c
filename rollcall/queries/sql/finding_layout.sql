SELECT 'NHS NUM DIFF' AS report, * EXCLUDE (row_no) FROM nhs_number_report
UNION ALL BY NAME
SELECT 'DOB DIFF' AS report, * EXCLUDE (row_no) FROM birth_date_report
UNION ALL BY NAME
SELECT 'DOD DIFF' AS report, * EXCLUDE (row_no) FROM death_date_report
UNION ALL BY NAME
SELECT 'SEX DIFF' AS report, * EXCLUDE (row_no) FROM gender_report
UNION ALL BY NAME
SELECT 'POSTCODE DIFF' AS report, * EXCLUDE (row_no) FROM postcode_report
UNION ALL BY NAME
SELECT 'NAME DIFF' AS report, * EXCLUDE (row_no) FROM name_report
