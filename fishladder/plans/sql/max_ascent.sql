-- uses: ascent_attempts, two_hour_calendar, accepted_subjects, accepted_antennas
SELECT tag, trial, presence, category, own.configuration, own.flow, temp,
    date_diff('us', capture_ts, own.trial_start) / 864e8 AS holding_days,
    own.trial_date, species, fork_length, trial_attempt, attempt_start, attempt_stop, max_antenna, distance,
    duration_s, time_to_max_s
FROM ascent_attempts
JOIN two_hour_calendar own USING (trial)
JOIN accepted_subjects USING (tag)
LEFT JOIN accepted_antennas ON antenna = max_antenna
WHERE species IN ('R', 'K')
QUALIFY row_number() OVER (PARTITION BY tag, trial ORDER BY max_antenna DESC, presence) = 1
