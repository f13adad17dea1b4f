-- uses: trial_waits
WITH times AS (
    SELECT species, flow, stop_us AS time_us, count(*) AS n_events FROM trial_waits WHERE event = 1 GROUP BY ALL
), hazards AS (
    SELECT species, flow, ceil(time_us / 6e7)::BIGINT AS trial_minute, n_events, n_events / count(*) AS hazard
    FROM times JOIN trial_waits USING (species, flow)
    WHERE start_us < time_us AND time_us <= stop_us
    GROUP BY species, flow, time_us, n_events
)
SELECT species, flow, trial_minute, sum(n_events)::BIGINT AS n_events,
    sum(sum(hazard)) OVER (PARTITION BY species, flow ORDER BY trial_minute) AS cumulative_hazard
FROM hazards
GROUP BY species, flow, trial_minute
