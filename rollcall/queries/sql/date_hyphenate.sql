SELECT *, completed[1:4] || '-' || completed[5:6] || '-' || completed[7:] AS repaired
FROM date_autofill
