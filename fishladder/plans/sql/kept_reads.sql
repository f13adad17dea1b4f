-- uses: read_fates
SELECT * FROM read_fates WHERE attempt_rate_fate = 'kept'
