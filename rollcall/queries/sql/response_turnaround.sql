SELECT batch_date, first_received_at::DATE - batch_date AS days, count(*) AS patients,
    sum(count(*)) OVER (PARTITION BY batch_date ORDER BY days) / saved AS answered_share
FROM answer_counts
JOIN (SELECT batch_date, count(*) AS saved FROM last_row_per_id GROUP BY ALL) USING (batch_date)
GROUP BY batch_date, days, saved
