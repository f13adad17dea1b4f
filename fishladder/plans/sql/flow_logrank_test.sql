-- uses: first_waits
WITH times AS (
    SELECT DISTINCT species, time_us,
        count(*) OVER later AS n,
        avg((flow = '150')::INTEGER) OVER later AS p,
        count(if(event = 1, 1, NULL)) OVER same AS d,
        count(if(event = 1 AND flow = '150', 1, NULL)) OVER same AS d_150
    FROM first_waits
    WINDOW later AS (PARTITION BY species ORDER BY time_us DESC), same AS (PARTITION BY species, time_us)
)
SELECT species,
    max(n) AS n_observations,
    sum(d_150)::BIGINT AS observed,
    sum(d * p) AS expected,
    sum(if(n = 1, 0, d * p * (1 - p) * (n - d) / (n - 1))) AS score_variance,
    pow(observed - expected, 2) / nullif(score_variance, 0) AS chi_square
FROM times
GROUP BY species
