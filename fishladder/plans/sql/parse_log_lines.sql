WITH stripped AS (
    SELECT source_file, line_no, trim(line, ' ' || chr(9) || chr(13)) AS body FROM log_lines
), recognised AS (
    SELECT *,
        CASE
            WHEN starts_with(body, '0,0,"Start Time = ') THEN 'start'
            WHEN starts_with(body, '0,0,"End Time = ') THEN 'end'
            WHEN body = '0,0,0' THEN 'unclean'
            WHEN starts_with(body, 'Antenna') THEN 'header'
            WHEN regexp_matches(body, '^\d{1,2},"\d{14}",') THEN 'read'
            ELSE 'garbled'
        END AS kind,
        regexp_extract(body, '^(\d{1,2}),"(\d{14})",', ['antenna', 'tag']) AS fields,
        regexp_extract(body, '^\d{1,2},"\d{14}",(\d{5}(\.\d{0,10})?)$', 1) AS serial,
        regexp_extract(body, '^0,0,"(?:Start|End) Time = (\d\d-\d\d-)(\d\d \d\d:\d\d:\d\d)"$',
            ['head', 'tail']) AS stamp
    FROM stripped
)
SELECT source_file, line_no, kind,
    try_cast(fields.antenna AS INTEGER) AS antenna,
    try_cast(fields.tag AS BIGINT) AS tag,
    CASE
        WHEN serial <> ''
        THEN TIMESTAMP '1899-12-30' + to_microseconds(round(serial::DECIMAL(26, 10) * 86400000000)::BIGINT)
        ELSE try_strptime(stamp.head || '20' || stamp.tail, '%m-%d-%Y %H:%M:%S')
    END AS ts
FROM recognised
