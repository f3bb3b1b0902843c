-- Records whose postcode is their 55th field, put into the usual layout by repeating that field.
SELECT * REPLACE (fields[:55] || fields[55:55] AS fields) FROM split_lines
