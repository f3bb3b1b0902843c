SELECT hospital,
    row_number() OVER (PARTITION BY hospital ORDER BY count(DISTINCT category) DESC, patient_id)
        AS place,
    patient_id, count(DISTINCT category) AS category_count,
    string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM discrepancies
JOIN latest_batch USING (batch_date)
GROUP BY hospital, patient_id
QUALIFY place <= 25
