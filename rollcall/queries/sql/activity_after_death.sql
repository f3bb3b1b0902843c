WITH deaths AS (
    SELECT patient_id, date_of_death,
        coalesce(bool_or(modified_user_id = 2518), false) AS backfilled
    FROM patient_demographics
    WHERE source_type = 'MANUAL'
    GROUP BY patient_id, date_of_death
    QUALIFY date_of_death = min(date_of_death) OVER (PARTITION BY patient_id)
),
activity AS (
    SELECT patient_id, created_date AS happened, 'number' AS kind FROM patient_numbers
    UNION ALL
    SELECT patient_id, modified_date, 'address' FROM patient_addresses
)
SELECT patient_id, date_of_death, backfilled, count(*) FILTER (kind = 'number') AS number_rows,
    count(*) FILTER (kind = 'address') AS address_rows, max(happened) AS last_activity
FROM deaths
JOIN activity USING (patient_id)
WHERE happened >= date_of_death + INTERVAL 1 DAY
GROUP BY ALL
