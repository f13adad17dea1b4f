-- uses: clean_reads
WITH downloads AS (
    SELECT 'archive' AS origin, source_file, tag, antenna, ts FROM detections
    WHERE tag IS NOT NULL AND antenna IS NOT NULL AND ts IS NOT NULL
    UNION
    SELECT 'log', source_file, tag, antenna, ts FROM clean_reads
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY origin, source_file) AS n_reads FROM downloads
), covered AS (
    SELECT DISTINCT origin AS other_origin, source_file AS other_file, tag, antenna, ts + to_microseconds(shift) AS ts
    FROM downloads, range(-5, 6) shifts(shift)
)
SELECT origin, source_file, other_origin, other_file, n_reads,
    count(*) AS n_shared, count(*) / n_reads AS containment, min(ts) AS first_ts, max(ts) AS last_ts
FROM sized JOIN covered USING (tag, antenna, ts)
WHERE origin <> other_origin OR source_file <> other_file
GROUP BY origin, source_file, other_origin, other_file, n_reads
HAVING 2 * count(*) >= n_reads
