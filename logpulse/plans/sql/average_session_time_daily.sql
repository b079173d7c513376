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
