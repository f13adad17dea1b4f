-- uses: attempt_table, accepted_roster, full_calendar
WITH tried AS (
    SELECT attempt_table.trial, count(*) AS attempts, count(DISTINCT attempt_table.tag) AS attempters,
        count(DISTINCT accepted_roster.tag) AS listed_attempters,
        max(max_antenna) AS best_antenna, median(duration_s) AS median_duration_s
    FROM attempt_table LEFT JOIN accepted_roster USING (tag, trial)
    GROUP BY ALL
), tanks AS (
    SELECT trial, count(*) AS listed FROM accepted_roster GROUP BY ALL
)
SELECT trial, flow, configuration, temp,
    coalesce(listed, 0) AS n_roster,
    coalesce(attempts, 0) AS n_attempts,
    coalesce(attempters, 0) AS n_attempters,
    coalesce(listed_attempters, 0) AS n_roster_attempters,
    n_roster_attempters / listed AS participation,
    best_antenna, median_duration_s
FROM full_calendar LEFT JOIN tried USING (trial) LEFT JOIN tanks USING (trial)
WHERE flow IN ('100', '150')
