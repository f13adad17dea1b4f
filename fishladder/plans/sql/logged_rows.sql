-- uses: clean_reads
SELECT row_number() OVER (ORDER BY source_file, line_no) AS seq, tag, antenna, ts, source_file FROM clean_reads
