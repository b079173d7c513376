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
), ranges AS (
    SELECT DISTINCT TRY_CAST(ip_from AS BIGINT) AS ip_from, TRY_CAST(ip_to AS BIGINT) AS ip_to, code, country
    FROM ip_ranges
    WHERE regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
      AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
      AND code IS NOT NULL AND country IS NOT NULL
),
floors AS (SELECT ip_from, min(country) AS country FROM ranges GROUP BY ip_from),
base AS (
    SELECT day, ip, count(*) AS hits, count(*) FILTER (WHERE contains(url, 'like=1')) AS likes,
           count(*) FILTER (WHERE regexp_full_match(url, '/id[0-9]+')) AS profile_views,
           count(DISTINCT CASE WHEN regexp_full_match(url, '/id[0-9]+') THEN substr(url, 2) END) AS distinct_profiles,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM hits GROUP BY day, ip
),
sv AS (SELECT day, ip, count(*) AS sessions, sum(duration) AS secs FROM sessions GROUP BY day, ip),
located AS (
    SELECT s.*, f.country AS country
    FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM base) s
    ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from
)
SELECT l.day, l.ip, l.hits, l.likes, l.profile_views, l.distinct_profiles, coalesce(sv.sessions, 0) AS sessions,
       CAST(coalesce(sv.secs, 0) AS BIGINT) AS session_seconds, l.first_ts, l.last_ts, l.country
FROM located l LEFT JOIN sv ON sv.day = l.day AND sv.ip = l.ip
