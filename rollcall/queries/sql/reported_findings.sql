-- Each finding with its report and its row there.
SELECT
    MAP {'nhs_number': 'NHS NUM', 'birth_date': 'DOB', 'death_date': 'DOD', 'gender': 'SEX',
        'postcode': 'POSTCODE', 'name': 'NAME'}[category] || ' DIFF' AS report,
    row_number() OVER (
        PARTITION BY batch_date, category ORDER BY kind NOT LIKE 'filled%', file_name, line_no
    ) AS row_no,
    *
FROM reconcile
