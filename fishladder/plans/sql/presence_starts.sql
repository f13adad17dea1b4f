-- uses: placed_reads
SELECT tag, presence, seq, antenna, ts, gap_s, trial, flow, configuration
FROM placed_reads
QUALIFY read_no = min(read_no) OVER (PARTITION BY tag, presence)
