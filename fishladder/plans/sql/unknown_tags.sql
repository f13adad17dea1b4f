-- uses: reads
WITH strays AS (
    SELECT tag, count(*) AS n_reads, min(ts) AS first_ts, max(ts) AS last_ts
    FROM reads ANTI JOIN subjects USING (tag)
    GROUP BY ALL
), register AS (
    SELECT DISTINCT tag AS candidate FROM subjects WHERE tag BETWEEN 0 AND 99999999999999
)
SELECT strays.*, count(candidate) AS n_candidates, CASE WHEN count(candidate) = 1 THEN min(candidate) END AS likely_tag
FROM strays LEFT JOIN register
    ON tag BETWEEN 0 AND 99999999999999 AND hamming(lpad(tag::VARCHAR, 14, '0'), lpad(candidate::VARCHAR, 14, '0')) = 1
GROUP BY tag, n_reads, first_ts, last_ts
