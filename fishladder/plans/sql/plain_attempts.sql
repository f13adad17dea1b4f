-- uses: run_reads
SELECT tag, run,
    min(ts) AS run_start,
    max(ts) AS run_stop,
    arg_min(antenna, read_no) AS first_antenna,
    arg_max(antenna, read_no) AS last_antenna,
    max(antenna) AS max_antenna,
    count(*) AS n_reads,
    date_diff('us', min(ts), max(ts)) / 1e6 AS duration_s,
    date_diff('us', first(ts ORDER BY antenna, ts), first(ts ORDER BY antenna DESC, ts)) / 1e6 AS time_to_max_s,
    arg_min(source_file, read_no) AS source_file
FROM run_reads
GROUP BY tag, run
