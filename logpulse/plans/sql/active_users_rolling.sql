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
counted AS (SELECT * FROM lenient WHERE status = '200'),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counted),
figures AS (
    SELECT s.day, count(DISTINCT ip) FILTER (c.day = s.day) AS daily_users,
           count(DISTINCT ip) FILTER (c.day > s.day - 7) AS weekly_users, count(DISTINCT ip) AS monthly_users
    FROM spine s LEFT JOIN counted c ON c.day BETWEEN s.day - 29 AND s.day GROUP BY s.day
)
SELECT day, daily_users, weekly_users, monthly_users, daily_users / nullif(monthly_users, 0) AS stickiness FROM figures
