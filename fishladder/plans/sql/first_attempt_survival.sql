-- uses: first_waits
WITH times AS (
    SELECT DISTINCT species, flow, time_us,
        count(*) OVER (PARTITION BY species, flow ORDER BY time_us DESC) AS n_at_risk,
        count(if(event = 1, 1, NULL)) OVER (PARTITION BY species, flow, time_us) AS n_events
    FROM first_waits
)
SELECT *, product(1 - n_events / n_at_risk) OVER (PARTITION BY species, flow ORDER BY time_us) AS survival
FROM times
WHERE n_events > 0
