-- uses: trial_ascents
WITH scores AS (
    SELECT species, flow, tag, configuration, avg(distance) AS score
    FROM trial_ascents
    WHERE isfinite(distance)
    GROUP BY ALL
)
SELECT species, flow, a.configuration AS configuration_a, b.configuration AS configuration_b, count(*) AS n_fish,
    avg(a.score) AS mean_distance_a, avg(b.score) AS mean_distance_b,
    stddev_samp(b.score - a.score) / sqrt(count(*)) AS std_error
FROM scores a JOIN scores b USING (species, flow, tag)
WHERE a.configuration < b.configuration
GROUP BY ALL
