-- uses: log_manifest, full_calendar
WITH files AS (
    SELECT split_part(source_file, '_', 1) AS reader, start_ts::DATE AS log_date, start_ts, end_ts
    FROM log_manifest
    WHERE status = 'usable'
), outages AS (
    SELECT reader, log_date, max(end_ts) OVER earlier AS off_ts, start_ts AS on_ts
    FROM files
    WINDOW earlier AS (PARTITION BY reader, log_date ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY off_ts < on_ts
)
SELECT *, date_diff('us', off_ts, on_ts) / 1e6 AS outage_s,
    coalesce((
        SELECT sum(date_diff('us', greatest(trial_start, off_ts), least(trial_stop, on_ts)))
        FROM full_calendar
        WHERE flow IN ('100', '150') AND trial_start < on_ts AND off_ts < trial_stop
    ), 0) / 1e6 AS trial_s
FROM outages
