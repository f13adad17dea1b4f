-- uses: period_verdicts, subject_verdicts, antenna_verdicts
WITH verdicts (sheet, verdict, sheet_rows) AS (
    SELECT 'periods', verdict, (SELECT count(*) FROM periods) FROM period_verdicts
    UNION ALL
    SELECT 'subjects', verdict, (SELECT count(*) FROM subjects) FROM subject_verdicts
    UNION ALL
    SELECT 'antennas', verdict, (SELECT count(*) FROM antennas) FROM antenna_verdicts
    UNION ALL
    SELECT 'roster', if(tag IS NULL OR trial IS NULL, 'null_key', 'accepted'), (SELECT count(*) FROM roster)
    FROM (SELECT DISTINCT * FROM roster)
    UNION ALL
    SELECT 'cameras', if(trial IS NULL OR video_start IS NULL, 'null_key', 'accepted'), (SELECT count(*) FROM cameras)
    FROM (SELECT DISTINCT * FROM cameras)
)
SELECT sheet, verdict, count(*) AS n_rows FROM verdicts GROUP BY ALL
UNION ALL
SELECT sheet, 'repeat', sheet_rows - count(*) FROM verdicts GROUP BY sheet, sheet_rows HAVING sheet_rows > count(*)
