-- uses: trial_waits
SELECT species, flow, bin_start_min,
    sum(least(stop_min, bin_start_min + 10) - greatest(start_min, bin_start_min)) AS minutes_at_risk,
    count(*) FILTER (event = 1 AND stop_min <= bin_start_min + 10) AS n_attempts,
    60 * n_attempts / minutes_at_risk AS attempts_per_hour
FROM (SELECT *, unnest(range(0, ceil(stop_min)::BIGINT, 10)) AS bin_start_min FROM trial_waits)
WHERE start_min < bin_start_min + 10
GROUP BY species, flow, bin_start_min
