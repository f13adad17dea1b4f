-- uses: attempt_table, accepted_roster, accepted_subjects
WITH records AS (
    SELECT tag, species,
        (SELECT count(*) FROM accepted_roster WHERE accepted_roster.tag = accepted_subjects.tag) AS n_trials,
        count(presence) AS n_attempts,
        coalesce(sum(duration_s), 0) AS total_duration_s,
        min(attempt_start) AS first_attempt_ts,
        max(max_antenna) AS best_antenna,
        first(trial ORDER BY max_antenna DESC, presence) AS best_trial
    FROM accepted_subjects LEFT JOIN attempt_table USING (tag)
    GROUP BY tag, species
)
SELECT *,
    CASE
        WHEN n_attempts > 0 THEN rank() OVER (PARTITION BY species ORDER BY best_antenna DESC NULLS LAST)
    END AS species_rank
FROM records
