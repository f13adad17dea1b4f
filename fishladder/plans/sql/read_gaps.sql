-- uses: steps
SELECT seq, tag, antenna, ts, gap_s, antenna - previous_antenna AS antenna_step FROM steps
