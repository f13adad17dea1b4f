-- uses: plain_attempts
SELECT leader.tag AS leader_tag, follower.tag AS follower_tag,
    count(*) AS n_follows,
    avg(date_diff('us', leader.run_start, follower.run_start)) / 1e6 AS mean_lag_s,
    min(follower.run_start) AS first_ts
FROM plain_attempts leader JOIN plain_attempts follower USING (source_file, first_antenna)
WHERE first_antenna = 1 AND leader.tag <> follower.tag
    AND leader.run_start < follower.run_start AND follower.run_start <= leader.run_start + INTERVAL 5 SECOND
GROUP BY ALL
