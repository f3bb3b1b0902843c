WITH said AS (
    SELECT patient_id, batch_date, last(traced_death_date ORDER BY file_name, line_no) AS death
    FROM matched_records
    WHERE traced_nhs_no IS NOT NULL
    GROUP BY patient_id, batch_date
)
SELECT later.patient_id, later.batch_date, earlier.batch_date AS previous_date,
    if(later.death IS NULL, 'withdrawn', 'redated') AS change,
    earlier.death AS old_value, later.death AS new_value,
    EXISTS (
        FROM manual_demographics d
        WHERE d.patient_id = later.patient_id AND date_of_death::VARCHAR = earlier.death
    ) AS in_registry
FROM said later
ASOF JOIN said earlier
    ON later.patient_id = earlier.patient_id AND later.batch_date > earlier.batch_date
WHERE earlier.death <> coalesce(later.death, '')
