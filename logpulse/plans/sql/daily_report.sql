WITH th AS (SELECT * FROM (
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
SELECT day, count(*) AS hits FROM counted GROUP BY day
) AS total_hits_daily_rows),
uc AS (SELECT * FROM (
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
counted AS (SELECT * FROM lenient WHERE status = '200'), ranges AS (
    SELECT DISTINCT TRY_CAST(ip_from AS BIGINT) AS ip_from, TRY_CAST(ip_to AS BIGINT) AS ip_to, code, country
    FROM ip_ranges
    WHERE regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
      AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
      AND code IS NOT NULL AND country IS NOT NULL
),
floors AS (SELECT ip_from, min(country) AS country FROM ranges GROUP BY ip_from),
day_ips AS (SELECT DISTINCT day, ip FROM counted),
located AS (
    SELECT s.*, f.country AS country
    FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM day_ips) s
    ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from
)
SELECT day, country, count(*) AS users FROM located GROUP BY day, country
) AS users_by_country_daily_rows),
ast AS (SELECT * FROM (
WITH strict AS (
    SELECT day, CAST(hour(ts) AS INTEGER) AS hour, ip, ts, method, url, protocol,
           CAST(status AS SMALLINT) AS status, TRY_CAST(bytes AS BIGINT) AS bytes, referer, user_agent
    FROM (
        SELECT log_day AS day, g.ip AS ip, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') AS ts, g.method AS method, g.url AS url,
               g.protocol AS protocol, TRY_CAST(g.status AS INTEGER) AS status, g.bytes AS bytes,
               g.referer AS referer, g.ua AS user_agent
        FROM (SELECT log_day, regexp_extract(line, '^([0-9.:]+) - - \[(\S+) [^"]+\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"',
                     ['ip', 't', 'method', 'url', 'protocol', 'status', 'bytes', 'referer', 'ua']) AS g
              FROM access_lines)
        WHERE g.ip <> ''
    ) s
    WHERE ts IS NOT NULL AND status IS NOT NULL AND status <= 32767
),
hits AS (SELECT * FROM strict WHERE status = 200), per_second AS (SELECT day, ip, ts, count(*) AS n, max(referer) AS ref FROM hits GROUP BY day, ip, ts),
gaps AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS fresh
    FROM per_second WINDOW w AS (PARTITION BY day, ip ORDER BY ts)
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY day, ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM gaps),
sessions AS (
    SELECT day, ip, min(ts) AS "start", max(ts) AS "end",
           CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration, CAST(sum(n) AS BIGINT) AS hits,
           arg_min(ref, ts) AS referer
    FROM numbered GROUP BY day, ip, sid
)
SELECT day, count(*) AS sessions, CAST(sum(duration) AS BIGINT) AS total_seconds,
       sum(duration)::DOUBLE / count(*) AS avg_seconds
FROM sessions GROUP BY day
) AS average_session_time_daily_rows),
sr AS (SELECT * FROM (
WITH strict AS (
    SELECT day, CAST(hour(ts) AS INTEGER) AS hour, ip, ts, method, url, protocol,
           CAST(status AS SMALLINT) AS status, TRY_CAST(bytes AS BIGINT) AS bytes, referer, user_agent
    FROM (
        SELECT log_day AS day, g.ip AS ip, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') AS ts, g.method AS method, g.url AS url,
               g.protocol AS protocol, TRY_CAST(g.status AS INTEGER) AS status, g.bytes AS bytes,
               g.referer AS referer, g.ua AS user_agent
        FROM (SELECT log_day, regexp_extract(line, '^([0-9.:]+) - - \[(\S+) [^"]+\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"',
                     ['ip', 't', 'method', 'url', 'protocol', 'status', 'bytes', 'referer', 'ua']) AS g
              FROM access_lines)
        WHERE g.ip <> ''
    ) s
    WHERE ts IS NOT NULL AND status IS NOT NULL AND status <= 32767
),
hits AS (SELECT * FROM strict WHERE status = 200), per_second AS (SELECT day, ip, ts, count(*) AS n, max(referer) AS ref FROM hits GROUP BY day, ip, ts),
gaps AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS fresh
    FROM per_second WINDOW w AS (PARTITION BY day, ip ORDER BY ts)
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY day, ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM gaps),
sessions AS (
    SELECT day, ip, min(ts) AS "start", max(ts) AS "end",
           CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration, CAST(sum(n) AS BIGINT) AS hits,
           arg_min(ref, ts) AS referer
    FROM numbered GROUP BY day, ip, sid
)
SELECT day, referer, count(*) AS sessions FROM sessions GROUP BY day, referer
) AS session_referers_daily_rows),
pl AS (SELECT * FROM (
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
) AS profile_liked_three_days_daily_rows),
nu AS (SELECT * FROM (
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
) AS new_users_daily_rows),
span AS (SELECT min(log_day) AS s, max(log_day) AS e FROM access_lines),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
ucm AS (SELECT day, map_from_entries(list(struct_pack(k := country, v := users) ORDER BY country)) AS m
        FROM uc WHERE country IS NOT NULL GROUP BY day),
uc_days AS (SELECT DISTINCT day FROM uc),
srm AS (SELECT day, map_from_entries(list(struct_pack(k := referer, v := sessions) ORDER BY referer)) AS m
        FROM sr GROUP BY day)
SELECT d.day, th.hits AS total_hits,
       CASE WHEN ud.day IS NOT NULL THEN coalesce(ucm.m, MAP {}) END AS users_by_country,
       ast.avg_seconds AS average_session_time, srm.m AS session_referers,
       pl.profiles AS profile_liked_three_days, nu.users AS new_users
FROM days d
LEFT JOIN th ON th.day = d.day LEFT JOIN uc_days ud ON ud.day = d.day LEFT JOIN ucm ON ucm.day = d.day
LEFT JOIN ast ON ast.day = d.day LEFT JOIN srm ON srm.day = d.day LEFT JOIN pl ON pl.day = d.day
LEFT JOIN nu ON nu.day = d.day
ORDER BY d.day
