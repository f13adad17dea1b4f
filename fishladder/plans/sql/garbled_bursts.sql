-- uses: parse_log_lines
WITH marked AS (
    SELECT *,
        count(if(kind <> 'garbled', 1, NULL)) OVER forwards AS burst,
        last_value(if(kind = 'read', ts, NULL) IGNORE NULLS) OVER forwards AS ts_before,
        last_value(if(kind = 'read', ts, NULL) IGNORE NULLS) OVER backwards AS ts_after
    FROM parse_log_lines
    WINDOW forwards AS (PARTITION BY source_file ORDER BY line_no),
        backwards AS (PARTITION BY source_file ORDER BY line_no DESC)
)
SELECT source_file, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS n_lines,
    ts_before, ts_after
FROM marked
WHERE kind = 'garbled'
GROUP BY source_file, burst, ts_before, ts_after
