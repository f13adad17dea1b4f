-- uses: accepted_antennas
WITH marked AS (
    SELECT source_file, antenna, tag IN (SELECT tag FROM excluded_tags WHERE reason = 'test') AS is_test
    FROM detections
    WHERE tag IS NOT NULL AND antenna IS NOT NULL AND ts IS NOT NULL
), tested AS (
    SELECT source_file, unnest((SELECT list(antenna) FROM accepted_antennas)) AS antenna
    FROM (SELECT DISTINCT source_file FROM marked WHERE is_test)
)
SELECT source_file, antenna,
    count(*) FILTER (is_test) AS n_test_reads,
    count(*) FILTER (NOT is_test) AS n_other_reads,
    CASE WHEN n_test_reads > 0 THEN 'ok' WHEN n_other_reads > 0 THEN 'missed' ELSE 'silent' END AS verdict
FROM tested LEFT JOIN marked USING (source_file, antenna)
GROUP BY source_file, antenna
