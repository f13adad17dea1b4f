-- uses: risk_intervals, full_calendar, accepted_subjects
SELECT tag, presence, category, trial, configuration, flow, temp,
    date_diff('us', capture_ts, trial_start) / 864e8 AS holding_days,
    trial_date, species, fork_length, trial_attempt, day_attempt, attempt_start, attempt_stop,
    event, start_min, stop_min,
    0e0 AS gap_start_min,
    stop_min - start_min AS gap_stop_min,
    row_number() OVER (PARTITION BY tag, trial_date ORDER BY trial, trial_interval) AS day_interval,
    coalesce(0 <= start_min AND start_min < stop_min, false) AS valid_interval
FROM risk_intervals JOIN full_calendar USING (trial) JOIN accepted_subjects USING (tag)
WHERE species IN ('R', 'K')
