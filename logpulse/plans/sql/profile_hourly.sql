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
pages AS (SELECT DISTINCT day, page FROM pv),
hrs AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT day, page, hour, count(*) AS hits, count(DISTINCT ip) AS users FROM pv GROUP BY day, page, hour)
SELECT p.day, p.page, h.hour, coalesce(c.hits, 0) AS hits, coalesce(c.users, 0) AS users
FROM pages p CROSS JOIN hrs h LEFT JOIN c ON c.day = p.day AND c.page = p.page AND c.hour = h.hour
