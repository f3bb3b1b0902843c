SELECT *,
    CASE WHEN length(digits) IN (4, 6) THEN rpad(digits, 8, '01') ELSE digits END AS completed,
    CASE length(digits) WHEN 4 THEN 'month_day' WHEN 6 THEN 'day' END AS filled
FROM date_digits
