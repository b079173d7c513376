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
hits AS (SELECT * FROM strict WHERE status = 200), toks AS (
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
u AS (SELECT s.day, f.country, count(*) AS users FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM day_ips) s
      ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from GROUP BY s.day, f.country),
h AS (SELECT s.day, f.country, count(*) AS hits FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM counted) s
      ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from GROUP BY s.day, f.country),
l AS (SELECT s.day, f.country, count(*) FILTER (WHERE contains(url, 'like')) AS likes, count(DISTINCT ip) AS like_users
      FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM hits) s
      ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from GROUP BY s.day, f.country),
keys AS (SELECT day, country FROM u UNION SELECT day, country FROM h UNION SELECT day, country FROM l)
SELECT k.day, k.country, u.users, h.hits, l.likes, l.like_users, l.likes::DOUBLE / l.like_users AS likes_per_user
FROM keys k
LEFT JOIN u ON u.day = k.day AND u.country IS NOT DISTINCT FROM k.country
LEFT JOIN h ON h.day = k.day AND h.country IS NOT DISTINCT FROM k.country
LEFT JOIN l ON l.day = k.day AND l.country IS NOT DISTINCT FROM k.country
