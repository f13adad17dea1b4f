-- uses: stored_rows=logged_rows, kept_reads, clean_reads, log_manifest, parse_log_lines
WITH lines AS (
    SELECT row_number() OVER (ORDER BY source_file, line_no) AS seq, source_file, line_no, repair, start_ts, end_ts
    FROM clean_reads JOIN log_manifest USING (source_file)
), spans AS (
    SELECT tag, presence, source_file, min(line_no) AS lowest, max(line_no) AS highest
    FROM kept_reads JOIN lines USING (seq)
    GROUP BY ALL
), garbled AS (
    SELECT spans.tag, presence, count(*) AS n_lines
    FROM spans JOIN parse_log_lines USING (source_file)
    WHERE kind = 'garbled' AND line_no BETWEEN lowest AND highest
    GROUP BY ALL
)
SELECT tag, presence,
    any_value(trial ORDER BY ts, seq) AS trial,
    first(source_file ORDER BY ts, seq) AS first_file,
    first(line_no ORDER BY ts, seq) AS first_line_no,
    first(source_file ORDER BY antenna DESC, ts, seq) AS peak_file,
    first(line_no ORDER BY antenna DESC, ts, seq) AS peak_line_no,
    count(*) AS n_reads,
    count(DISTINCT source_file) AS n_files,
    count(*) FILTER (repair <> 'none') AS n_repaired,
    coalesce(max(n_lines), 0) AS n_garbled,
    bool_or(ts <= start_ts + INTERVAL 40 SECOND OR ts >= end_ts - INTERVAL 40 SECOND) AS near_edge
FROM kept_reads JOIN lines USING (seq) LEFT JOIN garbled USING (tag, presence)
GROUP BY tag, presence
