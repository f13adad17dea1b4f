-- uses: clean_reads
SELECT source_file, seq AS read_no, tag, antenna, ts, 'archive' AS origin
FROM detections
WHERE source_file NOT IN (SELECT source_file FROM clean_reads)
UNION ALL
SELECT source_file, line_no, tag, antenna, ts, 'log' FROM clean_reads
