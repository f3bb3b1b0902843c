WITH cells AS (
    SELECT batch_date, patient_id, hospital,
        unnest(['nhs_number', 'birth_date', 'death_date', 'gender', 'postcode', 'name']) AS category
    FROM answer_counts
)
SELECT batch_date,
    ['hospital_category', 'hospital', 'category', 'all'][grouping(c.hospital, category) + 1]
        AS level,
    c.hospital, category, count(DISTINCT patient_id) AS answered, count(kind) AS findings,
    count(DISTINCT patient_id) FILTER (kind IS NOT NULL) AS flagged,
    flagged / answered AS flagged_share
FROM cells c
LEFT JOIN discrepancies USING (batch_date, patient_id, category)
GROUP BY batch_date, CUBE (c.hospital, category)
