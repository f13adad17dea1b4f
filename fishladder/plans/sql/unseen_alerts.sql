-- uses: reads, full_calendar
WITH judged AS (
    SELECT *, date_diff('us', ts, max(ts) OVER (ORDER BY seq)) > 24 * 3600e6 AS is_late FROM reads
), timely AS (
    SELECT *, lead(ts) OVER (PARTITION BY tag ORDER BY ts, seq) AS seen_again_ts FROM judged WHERE NOT is_late
)
SELECT seq, 'unseen' AS kind, tag, antenna, ts, seen_again_ts
FROM timely JOIN full_calendar ON trial_start <= ts AND ts < trial_stop
WHERE antenna <> 1 AND configuration = 500
    AND date_diff('us', ts, coalesce(seen_again_ts, (SELECT max(ts) FROM reads))) > 600e6
UNION ALL
SELECT seq, 'late', tag, antenna, ts, NULL FROM judged WHERE is_late
