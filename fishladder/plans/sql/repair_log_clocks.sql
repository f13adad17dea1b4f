-- uses: clean_reads
-- A read's fit is the greatest, over the lines up to it, of the least mean from there to a line at or after it.
-- No mean needs to span a point before which all times are at most those after it.
WITH marked AS (
    SELECT *, coalesce(
        max(ts) OVER (in_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        <= min(ts) OVER (in_file ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), true) AS opens
    FROM clean_reads
    WINDOW in_file AS (PARTITION BY source_file ORDER BY line_no)
), stretches AS (
    SELECT *, count_if(opens) OVER (PARTITION BY source_file ORDER BY line_no) AS stretch FROM marked
), means AS (
    SELECT source_file, opener.line_no AS first_line, closer.line_no,
        (2 * sum(date_diff('us', DATE '0001-01-01', closer.ts)) OVER onwards + count(*) OVER onwards)
            // (2 * count(*) OVER onwards) AS mean_us
    FROM stretches opener JOIN stretches closer USING (source_file, stretch)
    WHERE opener.line_no <= closer.line_no
    WINDOW onwards AS (PARTITION BY source_file, opener.line_no ORDER BY closer.line_no)
), least_means AS (
    SELECT *, min(mean_us) OVER (PARTITION BY source_file, first_line ORDER BY line_no DESC) AS least_us FROM means
)
SELECT source_file, line_no, tag, antenna, ts,
    TIMESTAMP '0001-01-01' + to_microseconds(max(least_us)::BIGINT) AS repaired_ts,
    date_diff('us', ts, repaired_ts) AS shift_us
FROM clean_reads JOIN least_means USING (source_file, line_no)
GROUP BY source_file, line_no, tag, antenna, ts
