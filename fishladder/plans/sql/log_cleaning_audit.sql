-- uses: parse_log_lines, footers, log_manifest, clean_reads
SELECT source_file, line_no, line,
    CASE
        WHEN status <> 'usable' THEN status
        WHEN parsed.kind = 'garbled' THEN 'garbled'
        WHEN parsed.kind IN ('start', 'end', 'unclean') AND line_no > 1 AND footers.kind IS NULL THEN 'surplus_marker'
        WHEN parsed.kind = 'read' AND repair IS NULL THEN 'no_time'
        ELSE nullif(repair, 'none')
    END AS action,
    CASE WHEN repair <> 'none' THEN clean_reads.ts END AS new_ts
FROM log_lines
JOIN parse_log_lines parsed USING (source_file, line_no)
JOIN log_manifest USING (source_file)
LEFT JOIN footers USING (source_file, line_no)
LEFT JOIN clean_reads USING (source_file, line_no)
WHERE action IS NOT NULL
