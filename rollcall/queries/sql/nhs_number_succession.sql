WITH RECURSIVE steps AS (
    SELECT registry_value AS old_number,
        last(traced_value ORDER BY batch_date, file_name, line_no) AS next_number
    FROM nhs_number_different
    WHERE registry_value <> repeat(registry_value[1], length(registry_value))
    GROUP BY registry_value
),
walks AS (
    SELECT old_number, next_number AS reached, [old_number] AS visited FROM steps
    UNION ALL
    SELECT w.old_number, s.next_number, list_append(visited, reached)
    FROM walks w
    JOIN steps s ON s.old_number = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT old_number, next_number, reached AS current_number, len(visited) AS hops,
    reached IS NULL AS in_loop
FROM steps
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_number FROM steps)) USING (old_number)
