-- uses: reads
WITH seen AS (
    SELECT DISTINCT tag, ts, date_trunc('second', ts) AS second_ts, split_part(source_file, '_', 1) AS reader FROM reads
), reaching AS (
    SELECT tag, ts, reader, unnest([second_ts, second_ts + INTERVAL 1 SECOND]) AS second_ts FROM seen
)
SELECT tag, count(DISTINCT second_ts) AS n_seconds, min(second_ts) AS first_ts, max(second_ts) AS last_ts
FROM seen JOIN reaching other USING (tag, second_ts)
WHERE other.reader <> seen.reader AND date_diff('us', other.ts, seen.ts) BETWEEN 0 AND 1000000
GROUP BY tag
