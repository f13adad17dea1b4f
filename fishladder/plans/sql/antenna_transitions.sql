-- uses: steps
SELECT previous_antenna AS from_antenna, antenna AS to_antenna,
    count(*) AS n_moves,
    count(DISTINCT tag) AS n_tags,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_antenna) AS move_share,
    median(gap_s) AS median_travel_s
FROM steps
WHERE gap_s <= 40 AND antenna <> previous_antenna
GROUP BY previous_antenna, antenna
