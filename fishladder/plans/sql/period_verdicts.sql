WITH entries AS (
    SELECT DISTINCT * REPLACE (if(temp::VARCHAR LIKE '%nan', NULL, temp) AS temp) FROM periods
), checked AS (
    SELECT *, CASE
        WHEN calendar IS NULL OR trial IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY calendar, trial) > 1 THEN 'conflict'
        WHEN (trial_start < trial_stop) IS NOT TRUE THEN 'bad_span'
    END AS fault
    FROM entries
)
SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN EXISTS (
    SELECT 1 FROM checked other
    WHERE other.fault IS NULL AND other.calendar = own.calendar AND other.trial <> own.trial
        AND other.trial_start < own.trial_stop AND own.trial_start < other.trial_stop
) THEN 'overlap' ELSE 'accepted' END) AS verdict
FROM checked own
