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
counted AS (SELECT * FROM lenient WHERE status = '200'), liked AS (
    SELECT DISTINCT day, 'id' || regexp_extract(request, '^.*/id([0-9]+)', 1) AS profile
    FROM counted WHERE contains(request, 'like=1') AND regexp_matches(request, '/id[0-9]')
),
streak AS (
    SELECT l0.day, l0.profile FROM liked l0
    JOIN liked l1 ON l1.profile = l0.profile AND l1.day = l0.day - 1
    JOIN liked l2 ON l2.profile = l0.profile AND l2.day = l0.day - 2
),
liked_days AS (SELECT DISTINCT day FROM liked)
SELECT d.day, count(s.profile) AS profiles FROM liked_days d LEFT JOIN streak s ON s.day = d.day GROUP BY d.day
