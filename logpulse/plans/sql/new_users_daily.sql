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
counted AS (SELECT * FROM lenient WHERE status = '200'), pairs AS (SELECT DISTINCT day AS file_day, ip, CAST(ts AS DATE) AS d FROM counted WHERE ts IS NOT NULL),
log_days AS (SELECT DISTINCT log_day AS day FROM access_lines),
cand AS (
    SELECT DISTINCT D.day, p.ip FROM log_days D JOIN pairs p ON p.d = D.day AND p.file_day BETWEEN D.day - 13 AND D.day
),
flagged AS (
    SELECT c.day, c.ip, NOT EXISTS (
        SELECT 1 FROM pairs q WHERE q.ip = c.ip AND q.file_day BETWEEN c.day - 13 AND c.day
                                AND q.d BETWEEN c.day - 13 AND c.day - 1) AS is_new
    FROM cand c
)
SELECT day, count(*) FILTER (WHERE is_new) AS users FROM flagged GROUP BY day
