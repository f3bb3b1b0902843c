-- A name that ends in __moved is that statement over records whose postcode has moved.
WITH request_fields (position, heading) AS (VALUES
    (1, 'id'), (2, 'nhs_no'), (3, 'chi_no'), (4, 'forename'), (5, 'surname'), (6, 'birth_date'),
    (7, 'death_date'), (8, 'sex'), (9, 'postcode')
),
written_headings AS (
    SELECT report, position, if(heading = 'Hospital', 'Unit', heading) AS heading
    FROM report_headings
    UNION ALL
    SELECT 'REQUEST', * FROM request_fields
),
written_cells AS (
    SELECT * FROM report_cells__moved
    UNION ALL
    SELECT 'REQUEST', batch_date, position, [patient_id, nhs_no, chi_no, first_name, last_name,
        birth_date, death_date, gender, postcode][position]
    FROM audit_snapshots, request_fields
)
SELECT batch_date, report AS output_name, position::BIGINT AS position, heading,
    count(written_cells.position) AS row_count,
    count(nullif(cell, '')) AS value_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count
FROM (SELECT DISTINCT batch_date FROM audit_snapshots)
CROSS JOIN written_headings
LEFT JOIN written_cells USING (batch_date, report, position)
GROUP BY ALL
