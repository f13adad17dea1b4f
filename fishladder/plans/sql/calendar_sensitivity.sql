-- uses: uncut_ascent_attempts, ascent_attempts
SELECT tag, trial,
    count(*) FILTER (NOT is_cut) AS full_attempts,
    count(*) FILTER (is_cut) AS two_hour_attempts,
    max(max_antenna) FILTER (NOT is_cut) AS full_max_antenna,
    max(max_antenna) FILTER (is_cut) AS two_hour_max_antenna,
    full_max_antenna - two_hour_max_antenna AS antennas_lost
FROM (SELECT *, false AS is_cut FROM uncut_ascent_attempts UNION ALL SELECT *, true FROM ascent_attempts)
GROUP BY tag, trial
