SELECT tag, antenna, ts, min(seq) AS seq, arg_min(source_file, seq) AS source_file, count(*) AS n_copies,
    ts::DATE AS read_date
FROM detections
WHERE tag IS NOT NULL AND antenna IS NOT NULL AND ts IS NOT NULL
GROUP BY tag, antenna, ts
