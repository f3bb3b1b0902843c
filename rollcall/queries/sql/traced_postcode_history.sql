WITH seen AS (
    SELECT patient_id, batch_date, last(traced_postcode ORDER BY file_name, line_no) AS postcode
    FROM matched_records
    WHERE traced_postcode IS NOT NULL
    GROUP BY patient_id, batch_date
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY batch_date)
        - row_number() OVER (PARTITION BY patient_id, postcode ORDER BY batch_date) AS island
    FROM seen
)
SELECT patient_id, row_number() OVER in_time AS version, postcode, min(batch_date) AS valid_from,
    lead(min(batch_date)) OVER in_time AS valid_to, count(*) AS batches
FROM islands
GROUP BY patient_id, postcode, island
WINDOW in_time AS (PARTITION BY patient_id ORDER BY min(batch_date))
