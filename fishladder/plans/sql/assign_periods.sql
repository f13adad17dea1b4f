-- uses: accepted_periods, full_calendar
SELECT seq, tag, ts, whole.trial, whole.trial_date, whole.flow, whole.configuration, whole.temp,
    cut.trial AS two_hour_trial, cut.flow AS two_hour_flow
FROM detections
LEFT JOIN full_calendar whole ON whole.trial_start <= ts AND ts < whole.trial_stop
LEFT JOIN (FROM accepted_periods WHERE calendar = 'two_hour') cut ON cut.trial_start <= ts AND ts < cut.trial_stop
