SELECT *,
    row_number() OVER (stratum ORDER BY sha256(batch_date || '|' || category || '|' || patient_id))
        AS draw,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 50) AS weight
FROM (SELECT DISTINCT batch_date, category, patient_id FROM discrepancies)
WINDOW stratum AS (PARTITION BY batch_date, category)
QUALIFY draw <= 50
