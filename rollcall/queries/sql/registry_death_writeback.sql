SELECT c.batch_date, c.patient_id, c.date_of_death, count(d.patient_id) AS rows_updated,
    count(*) FILTER (d.date_of_death <> c.date_of_death) AS rows_overwritten
FROM latest_changes c
LEFT JOIN manual_demographics d ON d.patient_id = c.patient_id
GROUP BY ALL
