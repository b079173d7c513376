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
v AS (SELECT day, hour, 'id' || regexp_extract(url, '/id([0-9]+)$', 1) AS profile FROM hits WHERE regexp_matches(url, '/id[0-9]+$')),
c AS (SELECT day, hour, profile, count(*) AS views FROM v GROUP BY day, hour, profile),
r AS (SELECT *, row_number() OVER (PARTITION BY day, hour ORDER BY views DESC, profile) AS rk FROM c)
SELECT day, hour, CAST(rk AS INTEGER) AS rank, profile, views FROM r WHERE rk <= 3 ORDER BY day, hour, rank
