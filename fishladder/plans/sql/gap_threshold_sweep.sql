-- uses: steps
WITH thresholds AS (
    SELECT unnest([5, 10, 20, 40, 80, 160, 320, 640]) AS threshold_s
), numbered AS (
    SELECT *, count(if(gap_s > threshold_s, 1, NULL)) OVER (PARTITION BY threshold_s, tag ORDER BY read_no) AS run
    FROM (SELECT *, unnest((SELECT list(threshold_s) FROM thresholds)) AS threshold_s FROM steps)
), runs AS (
    SELECT threshold_s, count(*) AS n_reads,
        date_diff('us', min(ts), max(ts)) / 1e6 AS duration_s, max(antenna) AS height
    FROM numbered
    GROUP BY threshold_s, tag, run
)
SELECT threshold_s, count(n_reads) AS n_runs, count(*) FILTER (n_reads = 1) AS n_single,
    avg(duration_s) AS mean_duration_s, avg(height) AS mean_max_antenna
FROM thresholds LEFT JOIN runs USING (threshold_s)
GROUP BY ALL
