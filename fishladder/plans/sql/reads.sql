-- uses: stored_rows
SELECT * FROM stored_rows
WHERE tag IS NOT NULL AND antenna IS NOT NULL AND ts IS NOT NULL AND tag NOT IN (SELECT tag FROM excluded_tags)
