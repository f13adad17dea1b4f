-- uses: clean_reads, overlapping_downloads
WITH fetched AS (
    SELECT 'archive' AS origin, source_file, seq AS read_no, tag, antenna, ts FROM detections
    WHERE tag IS NOT NULL AND antenna IS NOT NULL AND ts IS NOT NULL
    UNION ALL
    SELECT 'log', source_file, line_no, tag, antenna, ts FROM clean_reads
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY origin, source_file) AS n_others
    FROM (SELECT DISTINCT origin, source_file, tag, antenna, ts FROM fetched)
), covered AS (
    SELECT origin AS other_origin, source_file AS other_file, n_others, tag, antenna, ts + to_microseconds(shift) AS ts
    FROM sized, range(-5, 6) shifts(shift)
)
SELECT fetched.*, other_origin AS repeats_origin, other_file AS repeats_file
FROM fetched
JOIN overlapping_downloads USING (origin, source_file)
JOIN covered USING (other_origin, other_file, tag, antenna, ts)
WHERE (-n_others, other_origin, other_file) < (-n_reads, origin, source_file)
QUALIFY row_number() OVER (
    PARTITION BY origin, source_file, read_no ORDER BY n_others DESC, other_origin, other_file
) = 1
