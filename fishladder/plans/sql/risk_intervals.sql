-- uses: attempt_table, accepted_roster, full_calendar
WITH waits AS (
    SELECT *, 1 AS event FROM attempt_table
    UNION ALL BY NAME
    SELECT tag, trial, category, trial_date, trial_start, trial_stop, risk_origin, 0 AS event
    FROM attempt_table
    QUALIFY trial_attempt = max(trial_attempt) OVER (PARTITION BY tag, trial) AND category = 0
), clocked AS (
    SELECT *,
        if(category IN (3, 6, 7), risk_origin, trial_start) AS origin,
        trial_attempt = 1 AND lag(category) OVER in_day IS DISTINCT FROM 6 AS from_origin,
        lag(attempt_stop) OVER in_day AS previous_stop
    FROM waits
    WINDOW in_day AS (PARTITION BY tag, trial_date ORDER BY trial, trial_attempt NULLS LAST)
), everyone AS (
    SELECT *,
        date_diff('us', origin, if(from_origin, origin, previous_stop)) / 6e7 AS start_min,
        date_diff('us', origin, if(event = 1, attempt_start, trial_stop)) / 6e7 AS stop_min
    FROM clocked
    UNION ALL BY NAME
    SELECT tag, trial, 0 AS event, 0e0 AS start_min, date_diff('us', trial_start, trial_stop) / 6e7 AS stop_min
    FROM accepted_roster JOIN full_calendar USING (trial) ANTI JOIN attempt_table USING (tag, trial)
)
SELECT tag, trial, row_number() OVER (PARTITION BY tag, trial ORDER BY trial_attempt NULLS LAST) AS trial_interval,
    presence, category, trial_attempt, day_attempt, attempt_start, attempt_stop, event, start_min, stop_min
FROM everyone
