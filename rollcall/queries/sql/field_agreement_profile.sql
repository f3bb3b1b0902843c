SELECT batch_date, trace_code, field,
    count(*) FILTER (held IS NULL AND traced IS NULL) AS both_blank,
    count(held) FILTER (traced IS NULL) AS registry_only,
    count(traced) FILTER (held IS NULL) AS traced_only,
    count(*) FILTER (held = traced) AS agree,
    count(*) FILTER (held <> traced) AS disagree
FROM compared_fields
GROUP BY ALL
