-- uses: attempt_table
SELECT own.flow, own.trial_attempt,
    count(*) AS n_attempts,
    avg(own.max_antenna) AS mean_max_antenna,
    count(*) FILTER (own.max_antenna > previous.max_antenna) AS n_higher,
    count(*) FILTER (own.max_antenna < previous.max_antenna) AS n_lower,
    avg(date_diff('us', previous.attempt_stop, own.attempt_start) / 1e6) AS mean_rest_s
FROM attempt_table own LEFT JOIN attempt_table previous
    ON own.tag = previous.tag AND own.trial = previous.trial AND own.trial_attempt = previous.trial_attempt + 1
WHERE own.category = 0 AND own.flow IN ('100', '150')
GROUP BY ALL
