-- uses: merge_downloads
SELECT row_number() OVER (ORDER BY origin, if(origin = 'log', source_file, ''), read_no) AS seq,
    tag, antenna, ts, source_file
FROM merge_downloads
