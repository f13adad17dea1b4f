-- uses: reads, full_calendar
WITH outside AS (
    SELECT tag, ts FROM reads ANTI JOIN full_calendar ON trial_start <= ts AND ts < trial_stop
)
SELECT earlier.trial AS after_trial, later.trial AS before_trial,
    earlier.trial_stop AS hole_start, later.trial_start AS hole_stop,
    count(*) AS n_reads, count(DISTINCT tag) AS n_tags
FROM outside
ASOF JOIN full_calendar earlier ON ts >= earlier.trial_stop
ASOF JOIN full_calendar later ON ts < later.trial_start
GROUP BY ALL
