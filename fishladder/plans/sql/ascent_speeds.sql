-- uses: run_reads, accepted_antennas, accepted_subjects
WITH records AS (
    SELECT tag, run, antenna, ts
    FROM run_reads
    WINDOW earlier AS (PARTITION BY tag, run ORDER BY read_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(antenna > max(antenna) OVER earlier, true)
), climbs AS (
    SELECT tag, run, lag(antenna) OVER in_run AS from_antenna, antenna AS to_antenna,
        date_diff('us', lag(ts) OVER in_run, ts) / 1e6 AS travel_s,
        distance - lag(distance) OVER in_run AS metres
    FROM records LEFT JOIN accepted_antennas USING (antenna)
    WINDOW in_run AS (PARTITION BY tag, run ORDER BY antenna)
)
SELECT climbs.*,
    metres / nullif(travel_s, 0) AS speed_m_s,
    CASE WHEN fork_length > 0 THEN 1000 * speed_m_s / fork_length END AS body_lengths_s
FROM climbs LEFT JOIN accepted_subjects USING (tag)
WHERE from_antenna IS NOT NULL
