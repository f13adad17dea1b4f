-- uses: parse_log_lines, footers
WITH files AS (
    SELECT source_file,
        count(*) AS n_lines,
        count(*) FILTER (kind = 'read') AS n_reads,
        count(*) FILTER (kind = 'garbled') AS n_garbled,
        min(ts) FILTER (line_no = 1 AND kind = 'start') AS opened,
        min(ts) FILTER (kind = 'read') AS earliest,
        max(ts) FILTER (kind = 'read') AS latest
    FROM parse_log_lines
    GROUP BY ALL
)
SELECT source_file,
    coalesce(opened, earliest) AS start_ts,
    coalesce(footers.ts, latest) AS end_ts,
    n_lines, n_reads, n_garbled,
    CASE footers.kind WHEN 'end' THEN 'clean' WHEN 'unclean' THEN 'unclean' ELSE 'missing' END AS shutdown,
    CASE
        WHEN earliest IS NULL THEN 'no_reads'
        WHEN end_ts < start_ts + INTERVAL 5 MINUTE THEN 'too_short'
        ELSE 'usable'
    END AS status
FROM files LEFT JOIN footers USING (source_file)
