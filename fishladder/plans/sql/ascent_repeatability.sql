-- uses: trial_ascents
WITH repeated AS (
    SELECT species, flow, tag, distance, avg(distance) OVER fish AS fish_mean, count(*) OVER fish AS fish_rows
    FROM trial_ascents
    WHERE distance IS NOT NULL
    WINDOW fish AS (PARTITION BY species, flow, tag)
    QUALIFY fish_rows >= 2
), squares AS (
    SELECT species, flow,
        count(DISTINCT tag) AS n_fish,
        count(*) AS n_ascents,
        sum(pow(fish_mean - overall_mean, 2)) / (n_fish - 1) AS ms_between,
        sum(pow(distance - fish_mean, 2)) / (n_ascents - n_fish) AS ms_within,
        (n_ascents - sum(fish_rows) / n_ascents) / (n_fish - 1) AS m,
        count(DISTINCT distance) > 1 AS varies
    FROM (SELECT *, avg(distance) OVER (PARTITION BY species, flow) AS overall_mean FROM repeated)
    GROUP BY species, flow
)
SELECT * EXCLUDE (m, varies),
    CASE WHEN varies THEN (ms_between - ms_within) / (ms_between + (m - 1) * ms_within) END AS repeatability
FROM squares
WHERE n_fish >= 2
