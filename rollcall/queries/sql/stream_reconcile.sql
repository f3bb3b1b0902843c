SELECT batch_date, hospital, category, kind, count(*) AS findings,
    max(received_at) AS last_received_at
FROM reconcile
JOIN response_lines USING (file_name, line_no)
GROUP BY ALL
