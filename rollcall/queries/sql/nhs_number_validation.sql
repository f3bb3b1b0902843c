WITH entered AS (
    SELECT patient_id, nullif(number, '') AS number,
        translate(coalesce(number, ''), ' ,', '') AS bare, count(*) AS row_count
    FROM patient_numbers
    WHERE source_type = 'MANUAL' AND number_group_id = 120 AND patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id, number,
    CASE
        WHEN bare = '' THEN 'blank'
        WHEN NOT regexp_full_match(bare, '[0-9]{10}') THEN 'format'
        WHEN bare = repeat(bare[1], 10) THEN 'filler'
        WHEN list_sum([(ord(bare[i]) - 48) * (11 - i) FOR i IN range(1, 11)]) % 11 <> 0
            THEN 'check_digit'
    END AS problem,
    row_count
FROM entered
WHERE problem IS NOT NULL
