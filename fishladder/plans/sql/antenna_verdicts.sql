SELECT *, CASE
    WHEN antenna IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY antenna) > 1 THEN 'conflict'
    ELSE 'accepted'
END AS verdict
FROM (SELECT DISTINCT antenna, if(distance::VARCHAR LIKE '%nan', NULL, distance) AS distance FROM antennas)
