WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY batch_date) AS turn
    FROM death_date_changes
    WHERE chosen
),
counted AS (
    SELECT batch_date, c.patient_id, c.date_of_death, count(d.patient_id) AS manual_rows,
        count(d.patient_id) FILTER (turn = 1 AND d.date_of_death IS NULL) AS rows_changed
    FROM changes c
    LEFT JOIN manual_demographics d ON d.patient_id = c.patient_id
    GROUP BY ALL
)
SELECT batch_date, patient_id, date_of_death,
    CASE WHEN rows_changed > 0 THEN 'applied' WHEN manual_rows = 0 THEN 'no_manual_row'
        ELSE 'already_set' END AS outcome,
    rows_changed
FROM counted
