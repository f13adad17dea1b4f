-- uses: mode_fates
SELECT mode, seq, tag, presence, category, trial FROM mode_fates WHERE fate = 'kept'
