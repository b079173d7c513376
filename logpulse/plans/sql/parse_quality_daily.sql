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
counted AS (SELECT * FROM lenient WHERE status = '200'),
base AS (SELECT log_day AS day, count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\r\f\v]*')) AS blank,
                count(*) FILTER (WHERE regexp_full_match(line, '([0-9.:]+) - - \[(\S+) [^"]+\] "\w+ ([^"]+) HTTP/[0-9.]+" ([0-9]+) [0-9]+ "([^"]+)" "(.*?)"')) AS whole_line_valid,
                count(*) - count(DISTINCT line) AS repeated
         FROM access_lines GROUP BY log_day),
st AS (SELECT day, count(*) AS strict_valid FROM strict GROUP BY day),
tk AS (SELECT day, count(*) AS token_valid, count(*) FILTER (WHERE ts IS NULL) AS bad_time FROM lenient GROUP BY day)
SELECT b.day, b.lines, b.blank, coalesce(st.strict_valid, 0) AS strict_valid, coalesce(tk.token_valid, 0) AS token_valid,
       coalesce(tk.bad_time, 0) AS bad_time, b.whole_line_valid, b.repeated
FROM base b LEFT JOIN st USING (day) LEFT JOIN tk USING (day)
