-- uses: read_fates, two_hour_read_fates
SELECT 'attempt_rate' AS mode, attempt_rate_fate AS fate, * FROM read_fates
UNION ALL
SELECT 'video', video_fate, * FROM read_fates
UNION ALL
SELECT 'max_ascent', max_ascent_fate, * FROM two_hour_read_fates
