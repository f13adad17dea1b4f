-- uses: run_reads, accepted_antennas
WITH runs AS (
    SELECT min(ts)::DATE AS run_date,
        list(antenna) FILTER (antenna IN (SELECT antenna FROM accepted_antennas)) AS seen_by
    FROM run_reads
    GROUP BY tag, run
)
SELECT run_date, antenna,
    count(*) AS n_passes,
    count(*) FILTER (list_contains(seen_by, antenna)) AS n_detected,
    n_detected / n_passes AS efficiency
FROM runs JOIN accepted_antennas ON list_min(seen_by) < antenna AND antenna < list_max(seen_by)
GROUP BY run_date, antenna
