-- uses: steps
SELECT *, count(if(read_no = 1 OR gap_s > 40, 1, NULL)) OVER (PARTITION BY tag ORDER BY read_no) AS run FROM steps
