SELECT * EXCLUDE (ordinal) FROM numbered_text
