-- uses: mode_fates
SELECT mode,
    coalesce(
        mode_fates.fate, if(d.tag IS NULL OR d.antenna IS NULL OR d.ts IS NULL, 'incomplete', 'excluded_tag')
    ) AS fate,
    count(*) AS n_rows,
    count(DISTINCT d.tag) AS n_tags
FROM (SELECT *, unnest(['attempt_rate', 'max_ascent', 'video']) AS mode FROM detections) d
LEFT JOIN mode_fates USING (mode, seq)
GROUP BY 1, 2
