-- uses: stored_rows=merged_rows, attempt_table
SELECT * FROM attempt_table
