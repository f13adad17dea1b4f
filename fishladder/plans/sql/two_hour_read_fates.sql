-- uses: study_calendar=two_hour_calendar, read_fates
SELECT * FROM read_fates
