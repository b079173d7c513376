WITH toks AS (
    SELECT log_day AS day,
           list_transform(regexp_extract_all(line, '"([^"]*)"|\[([^\]]*)\]|(\S+)', 0),
               lambda x: CASE WHEN length(x) >= 2 AND (starts_with(x, '"') AND ends_with(x, '"')
                                                 OR starts_with(x, '[') AND ends_with(x, ']'))
                         THEN substr(x, 2, length(x) - 2) ELSE x END) AS tk
    FROM access_lines
),
lenient AS (
    SELECT day, tk[1] AS ip,
           CASE WHEN regexp_matches(tk[4], '^[^ ]+ .+$')
                THEN try_strptime(regexp_extract(tk[4], '^([^ ]+) ', 1), '%d/%b/%Y:%H:%M:%S') END AS ts,
           tk[5] AS request, tk[6] AS status
    FROM toks WHERE len(tk) >= 6
),
counted AS (SELECT * FROM lenient WHERE status = '200')
SELECT day, CAST(ts AS DATE) AS written_day, count(*) AS lines, count(*) FILTER (WHERE status = '200') AS hits,
       CAST(ts AS DATE) < day AS late
FROM lenient WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> day GROUP BY day, CAST(ts AS DATE)
