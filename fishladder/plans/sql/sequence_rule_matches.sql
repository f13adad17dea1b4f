-- uses: run_reads
-- For these three rules, the greedy match is also the longest.
WITH spelled AS (
    SELECT tag, run, read_no, lag(seq) OVER (PARTITION BY tag ORDER BY read_no) AS previous_seq, seq, previous_ts, ts,
        if(gap_s >= 5, 'P', '') || ['D', '', 'U'][2 + sign(antenna::BIGINT - previous_antenna)] AS added
    FROM run_reads
    QUALIFY gap_s <= 40
), letters AS (
    SELECT *, added[half] AS letter, row_number() OVER (PARTITION BY tag, run ORDER BY read_no, half) AS place
    FROM spelled JOIN range(1, 3) halves(half) ON half <= length(added)
), words AS (
    SELECT tag, run, string_agg(letter, '' ORDER BY place) AS word FROM letters GROUP BY ALL
), rules(rule, pattern) AS (
    VALUES ('give_up', 'U+P+D+'), ('retry', 'D+P*U+'), ('dither', 'UP*D(P*UP*D)+')
), pieces AS (
    SELECT rule, tag, run, generate_subscripts(regexp_split_to_array(word, pattern), 1) AS match_no,
        length(unnest(regexp_split_to_array(word, pattern))) AS n_skipped,
        length(unnest(regexp_extract_all(word, pattern))) AS n_letters
    FROM words, rules
), matches AS (
    SELECT *, sum(n_skipped + n_letters) OVER (PARTITION BY rule, tag, run ORDER BY match_no) AS last_place
    FROM pieces WHERE n_letters IS NOT NULL
)
SELECT rule, tag, run, match_no, n_letters, opener.previous_seq AS first_seq, closer.seq AS last_seq,
    opener.previous_ts AS match_start, closer.ts AS match_stop
FROM matches JOIN letters opener USING (tag, run) JOIN letters closer USING (tag, run)
WHERE opener.place = last_place - n_letters + 1 AND closer.place = last_place
