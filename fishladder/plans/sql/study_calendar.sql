-- uses: full_calendar
SELECT * FROM full_calendar
