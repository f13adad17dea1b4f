-- uses: accepted_periods
SELECT * EXCLUDE (calendar) FROM accepted_periods WHERE calendar = 'full'
