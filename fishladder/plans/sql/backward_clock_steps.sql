SELECT seq, source_file, tag, ts,
    lag(ts) OVER in_file AS previous_ts,
    date_diff('us', ts, lag(ts) OVER in_file) / 1e6 AS back_s,
    lead(seq) OVER in_file IS NULL AS is_last
FROM detections
WHERE ts IS NOT NULL
WINDOW in_file AS (PARTITION BY source_file ORDER BY seq)
QUALIFY ts < previous_ts
