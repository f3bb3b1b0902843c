-- A name that ends in __early is that statement over the files that came before the cut-off.
WITH held (output_name, patient_id, content, sign) AS (
    SELECT 'death_backfill_catch_up', patient_id, to_json(t), 1 FROM death_backfill_catch_up t
    UNION ALL
    SELECT 'death_backfill_catch_up', patient_id, to_json(t), -1
    FROM death_backfill_catch_up__early t
    UNION ALL
    SELECT 'findings_ledger', patient_id, to_json(t), 1 FROM findings_ledger t
    UNION ALL
    SELECT 'findings_ledger', patient_id, to_json(t), -1 FROM findings_ledger__early t
    UNION ALL
    SELECT 'traced_postcode_history', patient_id, to_json(t), 1 FROM traced_postcode_history t
    UNION ALL
    SELECT 'traced_postcode_history', patient_id, to_json(t), -1
    FROM traced_postcode_history__early t
    UNION ALL
    SELECT 'traced_master_upsert', patient_id, to_json(t), 1 FROM traced_master_upsert t
    UNION ALL
    SELECT 'traced_master_upsert', patient_id, to_json(t), -1 FROM traced_master_upsert__early t
)
SELECT output_name, patient_id,
    count(*) FILTER (gained < 0) AS rows_removed, count(*) FILTER (gained > 0) AS rows_added
FROM (SELECT output_name, patient_id, content, sum(sign) AS gained FROM held GROUP BY ALL)
WHERE gained <> 0
GROUP BY ALL
