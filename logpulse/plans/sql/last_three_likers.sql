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
t AS (SELECT day, split_part(substr(url, 2), '?', 1) AS page, ip, ts FROM hits WHERE contains(url, 'like=1')),
log_days AS (SELECT DISTINCT log_day AS day FROM access_lines),
w AS (SELECT D.day, t.page, t.ip, max(t.ts) AS ts FROM log_days D JOIN t ON t.day BETWEEN D.day - 4 AND D.day
      GROUP BY D.day, t.page, t.ip),
r AS (SELECT *, row_number() OVER (PARTITION BY day, page ORDER BY ts DESC, ip) AS rn FROM w)
SELECT day, page, list(ip ORDER BY rn) AS users FROM r WHERE rn <= 3 GROUP BY day, page
