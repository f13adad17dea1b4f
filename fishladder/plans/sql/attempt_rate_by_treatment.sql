-- uses: trial_waits
SELECT coalesce(species, 'all') AS species, coalesce(flow, 'all') AS flow, coalesce(layout, 'all') AS configuration,
    count(DISTINCT tag) AS n_fish,
    count(*) AS n_intervals,
    count(*) FILTER (event = 1) AS n_attempts,
    sum(gap_stop_min) / 60 AS hours_at_risk,
    n_attempts / hours_at_risk AS attempts_per_hour
FROM (SELECT *, coalesce(configuration::VARCHAR, 'unknown') AS layout FROM trial_waits) waits
GROUP BY CUBE (waits.species, waits.flow, layout)
HAVING count(*) > 0
