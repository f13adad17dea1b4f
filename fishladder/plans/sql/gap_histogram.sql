-- uses: steps
WITH bins AS (
    SELECT antenna = 1 AS at_entrance,
        CASE WHEN gap_s < 1 THEN 0 ELSE pow(2, floor(log2(gap_s))) END::BIGINT AS bin_low_s,
        count(*) AS n_gaps
    FROM steps
    WHERE read_no > 1
    GROUP BY ALL
)
SELECT *,
    sum(n_gaps) OVER (PARTITION BY at_entrance ORDER BY bin_low_s DESC)
        / sum(n_gaps) OVER (PARTITION BY at_entrance) AS survivor_share
FROM bins
