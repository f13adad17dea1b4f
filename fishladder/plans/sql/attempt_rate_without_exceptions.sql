-- uses: placed_reads=unstitched_reads, kept_reads=unfiltered_reads, attempt_rate
SELECT * EXCLUDE (category) FROM attempt_rate
