-- uses: placed_reads
SELECT seq, tag, presence, trial, previous_ts AS hidden_from, ts AS hidden_until, gap_s AS hidden_s,
    previous_antenna AS antenna_before, antenna AS antenna_after,
    max(antenna) OVER (in_presence ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        > max(antenna) OVER (in_presence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS went_further
FROM placed_reads
WINDOW in_presence AS (PARTITION BY tag, presence ORDER BY read_no)
QUALIFY holding
