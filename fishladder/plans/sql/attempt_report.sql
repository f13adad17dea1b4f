-- uses: attempt_table, full_calendar, accepted_subjects, accepted_antennas
SELECT tag, presence, trial, trial_attempt, category, attempt_start, max_antenna, distance, time_to_max_s, duration_s,
    CASE WHEN trial_attempt = 1 THEN date_diff('us', own.trial_start, attempt_start) / 1e6 END AS first_wait_s,
    date_diff('us', lag(attempt_stop) OVER in_trial, attempt_start) / 1e6 AS rest_s,
    species, fork_length, weight, own.flow, own.temp
FROM attempt_table
LEFT JOIN full_calendar own USING (trial)
LEFT JOIN accepted_subjects USING (tag)
LEFT JOIN accepted_antennas ON antenna = max_antenna
WINDOW in_trial AS (PARTITION BY tag, trial ORDER BY trial_attempt)
