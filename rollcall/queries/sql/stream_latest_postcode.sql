SELECT patient_id, nullif(postcode, '') AS postcode, modified_date, count(*) AS row_count
FROM latest_addresses
GROUP BY ALL
