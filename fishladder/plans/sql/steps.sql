-- uses: reads
SELECT *,
    row_number() OVER of_tag AS read_no,
    lag(ts) OVER of_tag AS previous_ts,
    lag(antenna) OVER of_tag AS previous_antenna,
    date_diff('us', lag(ts) OVER of_tag, ts) / 1e6 AS gap_s
FROM reads
WINDOW of_tag AS (PARTITION BY tag ORDER BY ts, seq)
