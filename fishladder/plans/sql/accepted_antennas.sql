-- uses: antenna_verdicts
SELECT antenna, distance FROM antenna_verdicts WHERE verdict = 'accepted'
