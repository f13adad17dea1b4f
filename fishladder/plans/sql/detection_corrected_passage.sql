-- uses: study_calendar=two_hour_calendar, kept_reads=ascent_reads, attempt_table, accepted_antennas
WITH peaks AS (
    SELECT tag, presence, first((ts, seq) ORDER BY antenna DESC, ts, seq) AS peak FROM kept_reads GROUP BY ALL
), sightings AS (
    SELECT tag, presence, list(antenna) AS seen, min(antenna) AS lowest, max(antenna) AS highest
    FROM kept_reads JOIN peaks USING (tag, presence) JOIN accepted_antennas USING (antenna)
    WHERE (ts, seq) <= peak
    GROUP BY ALL
), counts AS (
    SELECT period.flow, period.configuration, antenna,
        count(*) FILTER (antenna IN seen) AS n_seen,
        count(*) FILTER (antenna IN seen AND lowest < antenna) AS n_from_below,
        count(*) FILTER (antenna IN seen AND highest > antenna) AS n_onward,
        count(*) FILTER (NOT antenna IN seen AND lowest < antenna AND highest > antenna) AS n_missed
    FROM attempt_table
    JOIN study_calendar period USING (trial)
    LEFT JOIN sightings USING (tag, presence), accepted_antennas
    WHERE period.flow IN ('100', '150') AND period.configuration IS NOT NULL
    GROUP BY ALL
), estimates AS (
    SELECT *, n_from_below + n_seen * n_missed / nullif(n_onward, 0) AS n_arrived FROM counts
)
SELECT * EXCLUDE (n_arrived), n_from_below / nullif(n_arrived, 0) AS detection_chance,
    lead(n_arrived) OVER (PARTITION BY flow, configuration ORDER BY antenna)
        / nullif(n_arrived - n_from_below + n_seen, 0) AS onward_chance
FROM estimates
