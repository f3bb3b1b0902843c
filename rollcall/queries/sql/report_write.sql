WITH written AS (
    SELECT batch_date, report FROM reported_findings
    UNION ALL
    SELECT batch_date, 'TRACED DATA' FROM matched_records
)
SELECT batch_date, report, count(written.report) AS row_count
FROM (SELECT DISTINCT batch_date FROM audit_snapshots)
CROSS JOIN (SELECT DISTINCT report FROM report_headings)
LEFT JOIN written USING (batch_date, report)
GROUP BY ALL
