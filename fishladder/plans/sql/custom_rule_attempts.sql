-- uses: steps
WITH flagged AS (
    SELECT *, coalesce(gap_s > 60 AND antenna >= 3 AND previous_antenna >= 3 AND gap_s <= 600, false) AS stitched
    FROM steps
), numbered AS (
    SELECT *, count(if(read_no = 1 OR gap_s > 60 AND NOT stitched, 1, NULL))
        OVER (PARTITION BY tag ORDER BY read_no) AS presence
    FROM flagged
)
SELECT tag, presence, min(ts) AS attempt_start, max(ts) AS attempt_stop, max(antenna) AS max_antenna,
    count(*) AS n_reads, count(*) FILTER (stitched) AS n_stitched
FROM numbered
WHERE antenna <> 1
GROUP BY ALL
