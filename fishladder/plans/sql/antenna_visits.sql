-- uses: run_reads
WITH numbered AS (
    SELECT *,
        1 + count(if(gap_s <= 40 AND antenna <> previous_antenna, 1, NULL))
            OVER (PARTITION BY tag, run ORDER BY read_no) AS visit
    FROM run_reads
)
SELECT tag, run, visit, antenna, min(ts) AS arrive_ts, max(ts) AS leave_ts,
    date_diff('us', min(ts), max(ts)) / 1e6 AS residence_s,
    count(*) AS n_reads,
    CASE
        WHEN visit = 1 THEN 'first'
        WHEN antenna > arg_min(previous_antenna, read_no) THEN 'up'
        ELSE 'down'
    END AS direction
FROM numbered
GROUP BY tag, run, visit, antenna
