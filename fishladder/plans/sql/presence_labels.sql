-- uses: placed_reads
SELECT seq, tag, antenna, ts, holding, presence,
    last_value(trial IGNORE NULLS) OVER history AS trial,
    last_value(trial_date IGNORE NULLS) OVER history AS trial_date,
    last_value(trial_start IGNORE NULLS) OVER history AS trial_start,
    last_value(trial_stop IGNORE NULLS) OVER history AS trial_stop,
    last_value(risk_origin IGNORE NULLS) OVER history AS risk_origin,
    last_value(flow IGNORE NULLS) OVER history AS flow,
    last_value(configuration IGNORE NULLS) OVER history AS configuration
FROM placed_reads
WINDOW history AS (PARTITION BY tag ORDER BY ts, seq)
