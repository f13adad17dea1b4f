-- uses: read_fates
SELECT * FROM read_fates WHERE video_fate = 'kept'
