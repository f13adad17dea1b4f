-- uses: study_calendar=two_hour_calendar, kept_reads=ascent_reads, attempt_table
SELECT * FROM attempt_table
