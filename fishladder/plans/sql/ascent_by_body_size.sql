-- uses: trial_ascents, accepted_subjects
SELECT species, flow, (floor(fork_length / 20) * 20)::BIGINT AS length_class,
    count(*) AS n_ascents,
    count(DISTINCT tag) AS n_fish,
    avg(distance) AS mean_distance,
    median(distance) AS median_distance,
    avg(100000 * weight / pow(fork_length, 3)) AS mean_condition
FROM trial_ascents JOIN (SELECT tag, weight FROM accepted_subjects) USING (tag)
WHERE distance IS NOT NULL AND isfinite(fork_length) AND fork_length > 0
GROUP BY ALL
