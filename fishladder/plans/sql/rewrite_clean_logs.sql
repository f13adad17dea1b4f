-- uses: log_manifest, clean_reads
WITH files AS (
    SELECT * FROM log_manifest
    JOIN (SELECT source_file, count(*) AS n_clean FROM clean_reads GROUP BY ALL) USING (source_file)
), timed AS (
    SELECT *, (date_diff('us', TIMESTAMP '1899-12-30', ts)::HUGEINT * 10000000000 + 43200000000) // 86400000000 AS ticks
    FROM clean_reads
)
SELECT source_file, 1::BIGINT AS line_no, strftime(start_ts, '0,0,"Start Time = %m-%d-%y %H:%M:%S"') AS line FROM files
UNION ALL
SELECT source_file, 2, 'Antenna, Tag number, Time' FROM files
UNION ALL
SELECT source_file, 2 + row_number() OVER (PARTITION BY source_file ORDER BY line_no),
    printf('%d,"%014d",%d.%010d', antenna, tag, (ticks // 10000000000)::BIGINT, (ticks % 10000000000)::BIGINT)
FROM timed
UNION ALL
SELECT source_file, n_clean + 3, if(shutdown = 'clean', strftime(end_ts, '0,0,"End Time = %m-%d-%y %H:%M:%S"'), '0,0,0')
FROM files
