WITH totals AS (
    SELECT 'patients' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM patients
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'care_groups' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM care_groups
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'group_patients' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM group_patients
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patient_numbers' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM patient_numbers
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patient_demographics' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM patient_demographics
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patient_addresses' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM patient_addresses
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM totals
