WITH files AS (
    SELECT source_file, count(*) AS n_rows, min(seq) AS first_seq,
        list({'tag': tag, 'antenna': antenna, 'ts': ts} ORDER BY tag, antenna, ts)::VARCHAR AS contents
    FROM detections
    GROUP BY ALL
)
SELECT source_file, arg_min(source_file, first_seq) OVER (PARTITION BY contents) AS original_file, n_rows
FROM files
QUALIFY source_file <> original_file
