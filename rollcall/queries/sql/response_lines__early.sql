-- The lines of the files that had arrived by the cut-off.
SELECT * FROM response_lines
QUALIFY min(received_at) OVER (PARTITION BY file_name) < TIMESTAMP '2024-12-16'
