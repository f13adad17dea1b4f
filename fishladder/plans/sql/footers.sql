-- uses: parse_log_lines
SELECT source_file, line_no, kind, ts
FROM parse_log_lines
WHERE kind IN ('start', 'end', 'unclean', 'read')
QUALIFY line_no = max(line_no) OVER (PARTITION BY source_file) AND kind <> 'read'
