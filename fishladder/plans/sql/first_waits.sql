-- uses: trial_waits
SELECT species, flow, stop_us AS time_us, event FROM trial_waits WHERE wait_no = 1 AND start_min = 0
