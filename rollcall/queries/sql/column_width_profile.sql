SELECT report, position, heading,
    coalesce(nullif(greatest(length(heading), max(length(cell))), 0), 5) + 2 AS width
FROM report_headings
LEFT JOIN (FROM report_cells JOIN latest_batch USING (batch_date)) USING (report, position)
GROUP BY report, position, heading
