-- uses: attempt_rate
SELECT *,
    round(start_min * 6e7)::BIGINT AS start_us,
    round(stop_min * 6e7)::BIGINT AS stop_us,
    row_number() OVER (PARTITION BY tag, trial ORDER BY day_interval) AS wait_no
FROM attempt_rate
QUALIFY valid_interval AND flow IN ('100', '150')
