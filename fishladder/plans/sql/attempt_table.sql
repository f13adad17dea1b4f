-- uses: kept_reads
WITH summaries AS (
    SELECT tag, presence, category,
        any_value(trial ORDER BY ts, seq) AS trial,
        any_value(configuration ORDER BY ts, seq) AS configuration,
        min(ts) AS attempt_start,
        max(ts) AS attempt_stop,
        max(antenna) AS max_antenna,
        first(antenna ORDER BY ts, seq) AS first_antenna,
        last(antenna ORDER BY ts, seq) AS last_antenna,
        first(ts ORDER BY antenna, ts) AS low_ts
    FROM kept_reads
    GROUP BY ALL
), peaks AS (
    SELECT tag, presence, ts AS peak_ts, flow, trial_date, trial_start, trial_stop, risk_origin
    FROM kept_reads
    QUALIFY row_number() OVER (PARTITION BY tag, presence ORDER BY antenna DESC, ts, seq) = 1
)
SELECT summaries.* EXCLUDE (low_ts),
    date_diff('us', attempt_start, attempt_stop) / 1e6 AS duration_s,
    peak_ts,
    date_diff('us', low_ts, peak_ts) / 1e6 AS time_to_max_s,
    flow, trial_date, trial_start, trial_stop, risk_origin,
    row_number() OVER (PARTITION BY tag, trial ORDER BY presence) AS trial_attempt,
    row_number() OVER (PARTITION BY tag, trial_date ORDER BY presence) AS day_attempt
FROM summaries JOIN peaks USING (tag, presence)
