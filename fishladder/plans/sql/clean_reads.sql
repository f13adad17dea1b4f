-- uses: parse_log_lines, log_manifest
WITH imputed AS (
    SELECT source_file, line_no, tag, antenna, ts AS raw_ts,
        last_value(ts IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no DESC) AS filled_ts
    FROM parse_log_lines JOIN log_manifest USING (source_file)
    WHERE kind = 'read' AND status = 'usable'
), remaining AS (
    SELECT *,
        lag(filled_ts) OVER in_file AS previous_ts,
        lead(line_no) OVER in_file IS NULL AND filled_ts < lag(filled_ts) OVER in_file AS cut_short
    FROM imputed
    WHERE filled_ts IS NOT NULL
    WINDOW in_file AS (PARTITION BY source_file ORDER BY line_no)
)
SELECT source_file, line_no, tag, antenna,
    if(cut_short, previous_ts + INTERVAL 1 MILLISECOND, filled_ts) AS ts,
    CASE WHEN cut_short THEN 'final_time' WHEN raw_ts IS NULL THEN 'imputed' ELSE 'none' END AS repair
FROM remaining
