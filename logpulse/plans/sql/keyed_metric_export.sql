SELECT 'profile_hits' AS metric, page || '_' || strftime(day, '%Y-%m-%d') AS row_key, array_to_string(hour_counts, ' ') AS value FROM (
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
hits AS (SELECT * FROM strict WHERE status = 200), pv AS (SELECT day, url AS page, hour, ip FROM hits WHERE NOT contains(url, 'like=1')),
c AS (SELECT day, page, hour, count(*) AS n FROM pv GROUP BY day, page, hour)
SELECT day, page, [CAST(coalesce(sum(n) FILTER (WHERE hour = 0), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 1), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 2), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 3), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 4), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 5), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 6), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 7), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 8), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 9), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 10), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 11), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 12), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 13), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 14), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 15), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 16), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 17), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 18), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 19), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 20), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 21), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 22), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 23), 0) AS BIGINT)] AS hour_counts
FROM c GROUP BY day, page
) AS profile_hits_rows
UNION ALL
SELECT 'profile_users' AS metric, page || '_' || strftime(day, '%Y-%m-%d') AS row_key, array_to_string(hour_counts, ' ') AS value FROM (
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
hits AS (SELECT * FROM strict WHERE status = 200), pv AS (SELECT day, url AS page, hour, ip FROM hits WHERE NOT contains(url, 'like=1')),
c AS (SELECT day, page, hour, count(DISTINCT ip) AS n FROM pv GROUP BY day, page, hour)
SELECT day, page, [CAST(coalesce(sum(n) FILTER (WHERE hour = 0), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 1), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 2), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 3), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 4), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 5), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 6), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 7), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 8), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 9), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 10), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 11), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 12), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 13), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 14), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 15), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 16), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 17), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 18), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 19), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 20), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 21), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 22), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE hour = 23), 0) AS BIGINT)] AS hour_counts
FROM c GROUP BY day, page
) AS profile_users_rows
UNION ALL
SELECT 'user_most_visited_profiles' AS metric, ip || '_' || strftime(day, '%Y-%m-%d') AS row_key, array_to_string(profiles, ' ') AS value FROM (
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
hits AS (SELECT * FROM strict WHERE status = 200),
e AS (SELECT day, ip, substr(url, 2) AS profile FROM hits WHERE regexp_full_match(url, '/id[0-9]+')),
c AS (SELECT day, ip, profile, count(*) AS n FROM e GROUP BY day, ip, profile)
SELECT day, ip, list(profile ORDER BY n DESC, profile) AS profiles FROM c GROUP BY day, ip
) AS user_most_visited_profiles_rows
UNION ALL
SELECT 'profile_last_three_liked_users' AS metric, page || '_' || strftime(day, '%Y-%m-%d') AS row_key, array_to_string(users, ' ') AS value FROM (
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
hits AS (SELECT * FROM strict WHERE status = 200),
t AS (SELECT DISTINCT day, split_part(substr(url, 2), '?', 1) AS page, ip, ts FROM hits),
log_days AS (SELECT DISTINCT log_day AS day FROM access_lines),
w AS (SELECT DISTINCT D.day, t.page, t.ip, t.ts FROM log_days D JOIN t ON t.day BETWEEN D.day - 4 AND D.day),
r AS (SELECT *, row_number() OVER (PARTITION BY day, page ORDER BY ts DESC, ip) AS rn FROM w)
SELECT day, page, list(ip ORDER BY rn) AS users FROM r WHERE rn <= 3 GROUP BY day, page
) AS profile_last_three_liked_users_rows
