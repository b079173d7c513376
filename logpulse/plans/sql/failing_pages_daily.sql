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
)
SELECT day, split_part(url, '?', 1) AS page, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(DISTINCT ip) FILTER (status BETWEEN 400 AND 599) AS users,
       count(*) FILTER (status BETWEEN 400 AND 599) / count(*) AS failed_share
FROM strict GROUP BY ALL HAVING count(*) FILTER (status BETWEEN 400 AND 599) > 0
