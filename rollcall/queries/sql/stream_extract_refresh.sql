SELECT * FROM strip_commas
