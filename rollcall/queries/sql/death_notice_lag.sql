WITH first_notices AS (
    SELECT *, batch_date - date_of_death AS days
    FROM death_date_changes
    WHERE chosen
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY patient_id)
)
SELECT hospital, count(*) AS deaths,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
    list(days ORDER BY days)[(count(*) * 90 + 99) // 100] AS p90_days,
    max(days) AS max_days
FROM first_notices
JOIN last_row_per_id USING (batch_date, patient_id)
WHERE filled IS NULL AND days >= 0
GROUP BY hospital
