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
hits AS (SELECT * FROM strict WHERE status = 200), ranges AS (
    SELECT DISTINCT TRY_CAST(ip_from AS BIGINT) AS ip_from, TRY_CAST(ip_to AS BIGINT) AS ip_to, code, country
    FROM ip_ranges
    WHERE regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
      AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
      AND code IS NOT NULL AND country IS NOT NULL
),
floors AS (SELECT ip_from, min(country) AS country FROM ranges GROUP BY ip_from),
located AS (
    SELECT s.*, f.country AS country
    FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM hits) s
    ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from
)
SELECT day, country, count(*) FILTER (WHERE contains(url, 'like')) AS likes, count(DISTINCT ip) AS users,
       (count(*) FILTER (WHERE contains(url, 'like')))::DOUBLE / count(DISTINCT ip) AS likes_per_user
FROM located GROUP BY day, country ORDER BY day, country NULLS LAST
