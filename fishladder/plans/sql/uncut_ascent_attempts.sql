-- uses: kept_reads=ascent_reads, attempt_table
SELECT * FROM attempt_table
