-- uses: video_attempts, full_calendar, accepted_subjects
SELECT tag, attempt_start, attempt_stop, trial, trial_attempt, max_antenna, own.configuration, duration_s, video_start,
    round_even(date_diff('us', video_start, attempt_start) / 1e6, 0)::BIGINT AS clip_start_s,
    round_even(date_diff('us', video_start, attempt_stop) / 1e6, 0)::BIGINT AS clip_end_s
FROM video_attempts
JOIN full_calendar own USING (trial)
JOIN accepted_subjects USING (tag)
JOIN (SELECT DISTINCT * FROM cameras) USING (trial)
WHERE clip_start_s > 0 AND duration_s > 0 AND own.configuration IN (0, 212, 333)
