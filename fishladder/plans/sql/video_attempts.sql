-- uses: kept_reads=video_reads, attempt_table
SELECT * FROM attempt_table
