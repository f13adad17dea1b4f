-- uses: trial_ascents, accepted_antennas
SELECT species, flow, configuration, antenna, accepted_antennas.distance,
    count(*) AS n_ascents,
    count(*) FILTER (max_antenna >= antenna) AS n_reached,
    count(*) FILTER (max_antenna = antenna) AS n_stopped,
    n_reached / n_ascents AS share_reached
FROM (SELECT *, unnest((SELECT list(antenna) FROM accepted_antennas)) AS antenna FROM trial_ascents)
JOIN accepted_antennas USING (antenna)
WHERE configuration IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
