SELECT batch_date, file_name, line_no, patient_id, c.date_of_death,
    CASE
        WHEN c.date_of_death > received_at THEN 'in_future'
        WHEN bool_or(c.date_of_death < d.date_of_birth) THEN 'before_birth'
        WHEN bool_or(c.date_of_death <> d.date_of_death) THEN 'overwrites'
        WHEN filled IS NOT NULL THEN 'inexact'
    END AS doubt
FROM death_date_changes c
JOIN response_lines USING (file_name, line_no)
JOIN manual_demographics d USING (patient_id)
WHERE chosen
GROUP BY batch_date, file_name, line_no, patient_id, c.date_of_death, received_at, filled
HAVING doubt IS NOT NULL
