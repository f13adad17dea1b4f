-- uses: run_reads, study_calendar
SELECT *, false AS holding, run AS presence
FROM run_reads LEFT JOIN study_calendar ON trial_start <= ts AND ts < trial_stop
