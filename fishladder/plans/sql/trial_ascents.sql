-- uses: max_ascent
SELECT * FROM max_ascent WHERE flow IN ('100', '150')
