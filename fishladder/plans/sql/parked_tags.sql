-- uses: reads
SELECT tag, ts::DATE AS read_date,
    count(*) AS n_reads,
    count(DISTINCT date_trunc('minute', ts)) AS n_minutes,
    first(antenna ORDER BY at_antenna DESC, antenna) AS top_antenna,
    max(at_antenna) / count(*) AS top_share,
    count(*) / max(on_day) AS day_share
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY tag, ts::DATE, antenna) AS at_antenna,
        count(*) OVER (PARTITION BY ts::DATE) AS on_day
    FROM reads
)
GROUP BY 1, 2
HAVING count(*) >= 200
