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
ex AS (SELECT day, substr(url, 2) AS profile, hour, ip FROM hits WHERE regexp_full_match(url, '/id[0-9]+')),
lk AS (SELECT day, 'id' || regexp_extract(url, '^.*/id([0-9]+)', 1) AS profile, ip FROM hits
       WHERE contains(url, 'like=1') AND regexp_matches(url, '/id[0-9]')),
vw AS (SELECT day, profile, count(*) AS views, count(DISTINCT ip) AS viewers FROM ex GROUP BY day, profile),
ph AS (SELECT day, profile, hour, count(*) AS n FROM ex GROUP BY day, profile, hour),
pk AS (SELECT day, profile, arg_max(hour, n * 100 - hour) AS peak_hour FROM ph GROUP BY day, profile),
li AS (SELECT day, profile, count(*) AS likes, count(DISTINCT ip) AS likers FROM lk GROUP BY day, profile),
keys AS (SELECT day, profile FROM vw UNION SELECT day, profile FROM li)
SELECT k.day, k.profile, coalesce(vw.views, 0) AS views, coalesce(vw.viewers, 0) AS viewers,
       coalesce(li.likes, 0) AS likes, coalesce(li.likers, 0) AS likers, CAST(pk.peak_hour AS INTEGER) AS peak_hour
FROM keys k LEFT JOIN vw USING (day, profile) LEFT JOIN li USING (day, profile) LEFT JOIN pk USING (day, profile)
