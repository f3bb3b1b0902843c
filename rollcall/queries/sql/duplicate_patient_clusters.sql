WITH RECURSIVE holdings AS (
    SELECT DISTINCT patient_id, number_group_id, digits
    FROM national_digits
    WHERE length(digits) = 10 AND NOT is_filler
),
links AS (
    SELECT DISTINCT x.patient_id AS a, y.patient_id AS b
    FROM holdings x
    JOIN holdings y USING (number_group_id, digits)
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS patient_id, min(b) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY a
HAVING cluster_size > 1
