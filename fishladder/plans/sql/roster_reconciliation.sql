-- uses: attempt_table, accepted_roster, full_calendar, accepted_subjects
WITH pairs AS (
    SELECT tag, trial, count(presence) AS n_attempts, bool_or(presence IS NULL) AS listed
    FROM (SELECT tag, trial, presence FROM attempt_table UNION ALL BY NAME FROM accepted_roster)
    GROUP BY ALL
)
SELECT tag, trial,
    CASE WHEN NOT listed THEN 'attempts_only' WHEN n_attempts = 0 THEN 'roster_only' ELSE 'both' END AS side,
    n_attempts,
    trial_start IS NOT NULL AS known_trial,
    flow,
    tag IN (SELECT tag FROM accepted_subjects) AS registered
FROM pairs LEFT JOIN full_calendar USING (trial)
