SELECT *, CASE
    WHEN tag IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY tag) > 1 THEN 'conflict'
    ELSE 'accepted'
END AS verdict
FROM (
    SELECT DISTINCT tag, species, capture_ts,
        if(fork_length::VARCHAR LIKE '%nan', NULL, fork_length) AS fork_length,
        if(weight::VARCHAR LIKE '%nan', NULL, weight) AS weight
    FROM subjects
)
