-- Every cell of the seven reports.
WITH written AS (
    SELECT 'TRACED DATA' AS report, batch_date,
        [patient_id, nhs_no, chi_no, hsc_no, first_name, last_name, birth_date, death_date, gender,
            postcode, hospital, '', '', *COLUMNS('^trace')] AS cells
    FROM matched_records
    UNION ALL
    SELECT report, batch_date,
        [patient_id, first_name, last_name, hospital, nhs_no] || CASE report
            WHEN 'NHS NUM DIFF' THEN [chi_no, hsc_no, '', '', traced_nhs_no]
            WHEN 'DOB DIFF' THEN [birth_date, '', '', traced_birth_date]
            WHEN 'DOD DIFF' THEN [death_date, '', '', traced_death_date]
            WHEN 'SEX DIFF' THEN [gender, '', '', traced_gender]
            WHEN 'POSTCODE DIFF' THEN [postcode, '', '', traced_postcode]
            WHEN 'NAME DIFF' THEN ['', '', traced_first_name, traced_last_name,
                traced_alias_first_name, traced_alias_last_name]
        END || [comment]
    FROM finding_layout
)
SELECT report, batch_date, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
FROM written
