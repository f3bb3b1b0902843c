SELECT (received_at::DATE - days_back::INTEGER)::TIMESTAMP AS window_start,
    window_start + INTERVAL 7 DAY AS window_end, count(*) AS records,
    count(*) FILTER (field_count < 56) AS short_records,
    count(traced_nhs_no) FILTER (field_count >= 56) AS found_records
FROM (SELECT *, unnest(range(7)) AS days_back FROM parsed_records)
GROUP BY window_start
