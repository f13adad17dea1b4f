-- uses: subject_verdicts
SELECT * EXCLUDE (verdict) FROM subject_verdicts WHERE verdict = 'accepted'
