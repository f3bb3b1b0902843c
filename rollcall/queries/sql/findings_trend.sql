WITH kinds AS (
    FROM unnest(['nhs_number', 'birth_date', 'death_date', 'gender', 'postcode']) c(category),
        unnest(['missing', 'different']) k(kind)
    UNION ALL
    FROM unnest(['birth_date', 'death_date']) c, unnest(['filled_day', 'filled_month_day']) k
    UNION ALL
    SELECT 'name', 'different'
),
counted AS (
    SELECT batch_date, category, kind, count(patient_id) AS findings,
        count(DISTINCT patient_id) AS patients, answered
    FROM (SELECT batch_date, count(*) AS answered FROM answer_counts GROUP BY batch_date)
    CROSS JOIN kinds
    LEFT JOIN reconcile USING (batch_date, category, kind)
    GROUP BY ALL
)
SELECT *, 1000 * patients / answered AS per_thousand,
    lag(per_thousand) OVER (PARTITION BY category, kind ORDER BY batch_date)
        AS previous_per_thousand
FROM counted
