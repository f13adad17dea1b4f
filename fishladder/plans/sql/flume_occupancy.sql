-- uses: plain_attempts
WITH runs AS (
    SELECT split_part(source_file, '_', 1) AS reader, run_start::DATE AS run_date, run_start, run_stop
    FROM plain_attempts
), instants AS (
    SELECT *, date_diff('us', ts, lead(ts) OVER (PARTITION BY reader, run_date ORDER BY ts)) AS until_next_us
    FROM (SELECT DISTINCT reader, run_date, unnest([run_start, run_stop]) AS ts FROM runs)
), covered AS (
    SELECT reader, run_date, ts, until_next_us,
        count(*) AS n_at, count(*) FILTER (ts < run_stop) AS n_after, count(*) FILTER (ts = run_start) AS n_starting
    FROM instants JOIN runs USING (reader, run_date)
    WHERE ts BETWEEN run_start AND run_stop
    GROUP BY ALL
)
SELECT reader, run_date,
    sum(n_starting)::BIGINT AS n_runs,
    max(n_at) AS peak_fish,
    first(ts ORDER BY n_at DESC, ts) AS peak_ts,
    sum(if(n_after >= 1, until_next_us, 0)) / 1e6 AS occupied_s,
    sum(if(n_after >= 2, until_next_us, 0)) / 1e6 AS crowded_s
FROM covered
GROUP BY ALL
