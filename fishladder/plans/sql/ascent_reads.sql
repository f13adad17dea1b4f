-- uses: read_fates
SELECT * FROM read_fates WHERE max_ascent_fate = 'kept'
