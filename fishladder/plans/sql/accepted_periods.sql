-- uses: period_verdicts
SELECT * EXCLUDE (verdict) FROM period_verdicts WHERE verdict = 'accepted'
