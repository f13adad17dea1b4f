-- uses: attempt_table, merged_attempts
WITH earlier AS (
    SELECT tag, presence, category, trial, attempt_start, attempt_stop, max_antenna, peak_ts, trial_attempt, day_attempt
    FROM attempt_table
), later AS (
    SELECT tag, presence, category, trial, attempt_start, attempt_stop, max_antenna, peak_ts, trial_attempt, day_attempt
    FROM merged_attempts
)
SELECT *, 'unchanged' AS change_kind FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (tag, presence)
UNION ALL
SELECT *, 'inserted' FROM later ANTI JOIN earlier USING (tag, presence)
